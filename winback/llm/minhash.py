"""Near-duplicate document detection using bottom-k MinHash.

1. Sketch each document as its k lowest shingle hashes. Exact duplicates are handled separately.
2. Apply prefix filtering: similar sketches differ in few values, so they must share one of their
   rarest. Only those are indexed, so common phrases do not produce long posting lists.
3. Compare each member of a posting list with the list's leader. This connects a cluster of near
   duplicates in time linear in its size.
4. Compare members that are still in different components, so that no edge is missed.

Candidate pairs are never materialized as rows. Documents that share a long posting list are grouped
into bounded blocks. The lists only determine which blocks a document is compared against, and its
text is shuffled once per target block. Each pair is then checked against the estimate from its
union sketch, followed by the exact Jaccard similarity.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    broadcast,
    ceil,
    coalesce,
    col,
    dense_rank,
    desc,
    every,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from winback.defaults import SEED
from winback.llm.components import connected_components, union_components
from winback.llm.lookups import broadcast_if_small, join_summary, skew_join
from winback.llm.shingles import (
    SKETCH_TYPE,
    BitmapSignatures,
    SimilarityConfig,
    TextBatch,
)
from winback.llm.tasks import (
    make_batch_udf,
    ragged_ranges,
    ragged_offsets,
    sanitize_text,
)
from winback.runtime import get_shuffle_partitions
from winback.sources.scratch import materialize

# A value is hot if it occurs in at least HOT_SAMPLE_MIN_COUNT of about HOT_SAMPLE_DOCS sampled
# sketches. Its frequency is estimated from the sample to avoid shuffling all its rows to one task.
# Frequencies only order the values: they affect performance, never which edges are found.
HOT_SAMPLE_DOCS = 20_000
HOT_SAMPLE_MIN_COUNT = 10
MAX_HOT_VALUES = 250_000

# Long posting lists are split into tiles of this many documents per side. Lists of up to SHORT_LIST
# members are batched together, about ROWS_PER_BATCH members at a time.
TILE_DOCS = 1_000
SHORT_LIST = 100
ROWS_PER_BATCH = 10_000

# Approximate number of shingles per block. Each text counts as at least MIN_SHINGLES.
BLOCK_SHINGLES = 200_000
MIN_SHINGLES = 200

_PAIR_BATCH_SIZE = 100_000


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    ``component_id`` is the lowest id in the connected component, and that document is kept. The
    similarity threshold is inclusive. Text that is null or has no words never matches. Rows with
    the same id count as one document, which can match on any of its texts. Rows with a null id are
    kept and have no component. Other columns are ignored, and empty input gives empty output.
    """
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    sketch_udf = make_batch_udf(docs.sparkSession, similarity.sketch, SKETCH_TYPE)
    digest = unhex(sha2("text", 256)).alias("digest")
    sketched = texts.select("doc_id", digest, sketch_udf("text").alias("found"))
    sketches = materialize(sketched.select("doc_id", "digest", "found.*"))

    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    components = (
        _SimilaritySearch(texts, valid_sketches, similarity)
        .components()
        .toDF("doc_id", "root")
    )
    return sketches.join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("root", "doc_id").alias("component_id"),
        col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates``, unchanged, with one row per non-null id."""
    flagged = find_near_duplicates(docs, similarity).filter(col("doc_id").isNotNull())
    status_by_id = flagged.groupBy("doc_id").agg(
        every("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected = materialize(status_by_id.filter("NOT kept OR rows > 1"))

    rows = docs.select("doc_id", "text", struct("*").alias("row"))
    unique_rows = rows.join(
        broadcast_if_small(affected.select("doc_id")), "doc_id", "left_anti"
    )
    duplicate_ids = affected.filter("kept").select("doc_id")
    if duplicate_ids.isEmpty():
        return unique_rows.select("row.*")
    duplicate_rows = rows.join(broadcast_if_small(duplicate_ids), "doc_id", "left_semi")
    deduped_rows = duplicate_rows.groupBy("doc_id").agg(
        max_by("row", sanitize_text()).alias("row")
    )
    return unique_rows.select("row").union(deduped_rows.select("row")).select("row.*")


@dataclass(frozen=True)
class _SimilaritySearch:
    """Similarity self-join over documents with a non-null id and at least one shingle."""

    texts: DataFrame
    sketches: DataFrame
    similarity: SimilarityConfig

    def components(self) -> DataFrame:
        copies = materialize(self._exact_copies())
        postings = materialize(
            self._postings(broadcast_if_small(copies.drop("original")))
        )
        members = materialize(_assign_posting_leaders(postings))
        signatures = materialize(self._outlines(members))
        initial_components = connected_components(self._links(members, signatures))
        remaining_edges = self._links(
            materialize(_find_unresolved_postings(members, initial_components)),
            signatures,
        )
        edges = initial_components.union(remaining_edges).union(
            copies.select("doc_id", "original")
        )
        return connected_components(edges)

    def _exact_copies(self) -> DataFrame:
        digests = self.sketches.select("doc_id", "digest")
        groups = digests.groupBy("digest").agg(
            F.min("doc_id").alias("original"), F.count("*").alias("rows")
        )
        duplicates = join_summary(
            digests, groups.filter("rows > 1").drop("rows"), "digest", by="doc_id"
        )
        return duplicates.filter("doc_id != original")

    def _postings(self, copies: DataFrame) -> DataFrame:
        """Return each document's ``max_mismatches + 1`` rarest values with their ``position``.

        Values unique to one document count toward this prefix but need no posting list.
        """

        def explode_sketches(sketches: DataFrame) -> DataFrame:
            originals = sketches.join(copies, ["doc_id", "digest"], "left_anti")
            return originals.select("doc_id", explode("sketch").alias("value"))

        fraction = HOT_SAMPLE_DOCS / max(self.sketches.count(), HOT_SAMPLE_DOCS)
        sample_counts = (
            explode_sketches(self.sketches.sample(fraction, SEED))
            .groupBy("value")
            .count()
        )
        hot_values = materialize(
            sample_counts.filter(col("count") >= HOT_SAMPLE_MIN_COUNT)
            .select("value", ceil(col("count") / fraction).alias("estimate"))
            .orderBy(desc("estimate"))
            .limit(MAX_HOT_VALUES)
        )
        frequency_window = Window.partitionBy(
            "value", when(isnotnull("estimate"), col("doc_id"))
        )
        rank_window = Window.partitionBy("doc_id").orderBy(
            desc("frequency"), desc("value")
        )
        sizes = self.sketches.select(
            "doc_id", "n_shingles", "max_mismatches"
        ).distinct()
        sketch_length = least("n_shingles", lit(self.similarity.sketch_size))
        return (
            explode_sketches(self.sketches)
            .join(broadcast(hot_values), "value", "left")
            .withColumn(
                "frequency", coalesce("estimate", F.count("*").over(frequency_window))
            )
            .filter("frequency > 1")
            .select("doc_id", "value", dense_rank().over(rank_window).alias("rank"))
            .join(sizes, "doc_id")
            .withColumn("position", sketch_length - col("rank"))
            .filter("position <= max_mismatches")
            .select("value", "doc_id", "position", "n_shingles")
        )

    def _outlines(self, members: DataFrame) -> DataFrame:
        """Return each member's size, bitmap and ``block`` (a shard of its longest posting list)."""
        longest_list = F.max(struct("size", "value", "parts")).alias("list")
        shard = pmod(xxhash64("doc_id"), col("list.parts"))
        with_longest_list = (
            members.groupBy("doc_id").agg(longest_list).join(self.sketches, "doc_id")
        )
        block = xxhash64("list.value", shard).alias("block")
        return with_longest_list.select(
            "doc_id", "n_shingles", "bitmap", block
        ).distinct()

    def _links(self, members: DataFrame, signatures: DataFrame) -> DataFrame:
        """Return edges connecting each probe (``seeker``) to all similar members of its list."""
        similarity = self.similarity
        routes = materialize(self._visits(members, signatures))
        candidate_ids = broadcast_if_small(routes.select("doc_id"))
        texts = self.texts.join(candidate_ids, "doc_id", "left_semi").distinct()
        candidates = skew_join(routes, texts, "doc_id", by="to").withColumns(
            {"low": least("block", "to"), "high": greatest("block", "to")}
        )

        def verify_pairs(rows: pa.Table) -> pa.Table:
            return _verify_candidate_pairs(similarity, rows)

        return candidates.groupBy("low", "high").applyInArrow(
            verify_pairs, "id bigint, root bigint"
        )

    def _visits(self, members: DataFrame, signatures: DataFrame) -> DataFrame:
        """Route each document to every target block (``to``) that contains a candidate match."""
        similarity = self.similarity
        with_signatures = members.join(signatures, "doc_id")
        num_batches = max(
            members.count() // ROWS_PER_BATCH,
            4 * get_shuffle_partitions(members.sparkSession),
        )
        grid_rows, grid_cols = (
            ceil(col(name) / TILE_DOCS) for name in ("seekers", "size")
        )
        row, column = (
            pmod(xxhash64("doc_id"), count) for count in (grid_rows, grid_cols)
        )
        # In a list's tile grid, replicate each probe across a row and each member down a column.
        member_cells = sequence(column, grid_rows * grid_cols - 1, grid_cols)
        probe_cells = sequence(row * grid_cols, (row + 1) * grid_cols - 1)
        cells = when(col("seeker"), array_union(member_cells, probe_cells)).otherwise(
            member_cells
        )
        cell = col("cell")
        tile = xxhash64("value", "cell")
        tiled = with_signatures.withColumn("cell", explode(cells)).select(
            *("doc_id", "component", "block", "n_shingles", "bitmap"),
            when(col("size") > SHORT_LIST, tile)
            .otherwise(tile % num_batches)
            .alias("bundle"),
            tile.alias("tile"),
            (col("seeker") & (floor(cell / grid_cols) == row)).alias("seeks"),
            (cell % grid_cols == column).alias("sought"),
        )

        def filter_pairs(batch: pa.Table) -> pa.Table:
            return _filter_candidate_pairs(similarity, batch)

        schema = "doc_id bigint, component bigint, block bigint, to bigint"
        return tiled.groupBy("bundle").applyInArrow(filter_pairs, schema).distinct()


def _assign_posting_leaders(postings: DataFrame) -> DataFrame:
    """Return the members of non-singleton posting lists, flagging each leader as ``seeker``.

    The leader has the lowest prefix position. In a cluster of near duplicates, that is the document
    closest to their shared content.
    """
    total_shingles = F.sum(greatest("n_shingles", lit(MIN_SHINGLES)))
    list_stats = postings.groupBy("value").agg(
        F.min(struct("position", "doc_id"))["doc_id"].alias("leader"),
        F.count("*").alias("size"),
        ceil(total_shingles / BLOCK_SHINGLES).alias("parts"),
    )
    return join_summary(
        postings, list_stats.filter("size > 1"), "value", by="doc_id"
    ).select(
        *("value", "doc_id", "size", "parts"),
        col("doc_id").alias("component"),
        (col("doc_id") == col("leader")).alias("seeker"),
        lit(1).alias("seekers"),
    )


def _find_unresolved_postings(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the posting lists, excluding leaders, that still span multiple components.

    Every missing edge has an endpoint outside its list's largest component, so only those members
    are flagged as probes (``seeker``).
    """
    non_leaders = members.filter("NOT seeker").select("value", "doc_id")
    labelled = non_leaders.join(components.toDF("doc_id", "root"), "doc_id", "left")
    component = coalesce("root", "doc_id").alias("component")
    labelled = materialize(labelled.select("value", "doc_id", component))
    list_stats = (
        labelled.groupBy("value", "component")
        .count()
        .groupBy("value")
        .agg(
            F.max(struct("count", "component")).alias("largest"),
            F.sum("count").alias("size"),
        )
        .withColumn("seekers", col("size") - col("largest.count"))
        .filter("seekers > 0")
    )
    is_probe = col("component") != col("largest.component")
    return join_summary(labelled, list_stats, "value", by="doc_id").withColumn(
        "seeker", is_probe
    )


def _filter_candidate_pairs(similarity: SimilarityConfig, batch: pa.Table) -> pa.Table:
    """Filter each tile's pairs by bitmap signature and route each side to the other's block."""
    rows = batch.sort_by("tile")
    signatures = BitmapSignatures(similarity, rows)
    tiles = rows["tile"].to_numpy()
    components = rows["component"].to_numpy()
    blocks, block_idx = np.unique(rows["block"].to_numpy(), return_inverse=True)
    probes, targets = (
        np.flatnonzero(rows[name].to_numpy()) for name in ("seeks", "sought")
    )
    starts = np.searchsorted(tiles[targets], tiles[probes])
    counts = np.searchsorted(tiles[targets], tiles[probes], side="right") - starts

    split_points = (
        np.flatnonzero(np.diff(ragged_offsets(counts) // _PAIR_BATCH_SIZE)) + 1
    )
    routes = []
    for chunk in np.split(np.arange(len(probes)), split_points):
        left = np.repeat(probes[chunk], counts[chunk])
        right = targets[ragged_ranges(starts[chunk], counts[chunk])]
        pairs = np.stack([left, right])[:, components[left] != components[right]]
        pairs = pairs[:, signatures.may_link(*pairs)]
        routes.append(np.unique(pairs * len(blocks) + block_idx[pairs[::-1]]))
    row_idx, target_block_idx = np.divmod(
        np.unique(np.concatenate(routes)), len(blocks)
    )
    routed = rows.select(["doc_id", "component", "block"]).take(row_idx)
    return routed.append_column("to", pa.array(blocks[target_block_idx]))


def _verify_candidate_pairs(similarity: SimilarityConfig, rows: pa.Table) -> pa.Table:
    """Compare candidates across two blocks or within one, skipping pairs already connected."""
    texts = TextBatch(similarity, rows["text"].combine_chunks())
    components, component_idx = np.unique(
        rows["component"].to_numpy(), return_inverse=True
    )
    blocks = rows["block"].to_numpy()
    roots = np.arange(len(components))
    sides = [np.flatnonzero(blocks == block) for block in (blocks.min(), blocks.max())]
    small_side, large_side = sorted(sides, key=len)
    for i, probe in enumerate(small_side):
        candidates = (
            large_side[i + 1 :] if len(small_side) == len(blocks) else large_side
        )
        unconnected = candidates[
            roots[component_idx[candidates]] != roots[component_idx[probe]]
        ]
        matched = component_idx[texts.similar_to(probe, unconnected)]
        union_components(roots, np.full(len(matched), component_idx[probe]), matched)
    is_merged = roots != np.arange(len(roots))
    return pa.table({"id": components[is_merged], "root": components[roots[is_merged]]})
