"""Brute-force DuckDB reference queries with exact results for the three deduplication operators."""

# Connected components: label each node with its minimum reachable id. Expects ``nodes(id)`` and a
# symmetric edge list ``links(a, b)``.
_COMPONENTS_SQL = """
    reached(id, other) AS (
        SELECT id, id FROM nodes
        UNION
        SELECT id, b FROM reached JOIN links ON a = other
    ),
    components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)
"""

_LOWERCASE_TRANSLATE_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

LINES_AFTER_DEDUP = rf"""
    WITH lines AS (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
    ),
    judged AS (
        SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped
        FROM (
            SELECT *, translate(
                regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g'), {_LOWERCASE_TRANSLATE_ARGS}
            ) AS key
            FROM lines
        )
    )
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
           sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
               AS kept_sha256
    FROM judged
    GROUP BY doc_id
"""

WORD_PAIR_COMPONENTS = rf"""
    WITH RECURSIVE nodes AS (
        SELECT doc_id AS id,
               if(len(words) < 2, words, list_distinct(
                   list_transform(range(1, len(words)), lambda i: words[i] || ' ' || words[i + 1])
               )) AS shingles
        FROM (
            SELECT doc_id, regexp_extract_all(
                translate(coalesce(text, ''), {_LOWERCASE_TRANSLATE_ARGS}), '[^ \x09-\x0D]+'
            ) AS words
            FROM documents
        )
    ),
    members AS (SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM nodes),
    links AS (
        SELECT x.id AS a, y.id AS b
        FROM members x JOIN members y USING (shingle)
        GROUP BY x.id, y.id, x.size, y.size
        HAVING 100 * count(*) >= 80 * (x.size + y.size - count(*))
    ),
    {_COMPONENTS_SQL}
    SELECT id AS doc_id, len(shingles) AS n_shingles, component_id, id = component_id AS kept
    FROM nodes JOIN components USING (id)
"""

COSINE_COMPONENTS = f"""
    WITH RECURSIVE nodes AS (SELECT vec_id AS id, embedding::DOUBLE[] AS v FROM embeddings),
    usable AS MATERIALIZED (
        SELECT * FROM nodes
        WHERE len(list_filter(v, lambda x: isfinite(x))) = len(v)
          AND len(list_filter(v, lambda x: x <> 0)) > 0
    ),
    links AS (
        SELECT x.id AS a, y.id AS b FROM usable x, usable y
        WHERE x.id <> y.id AND list_cosine_similarity(x.v, y.v) >= 0.95
    ),
    {_COMPONENTS_SQL}
    SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links, component_id,
           id = component_id AS kept
    FROM components
"""
