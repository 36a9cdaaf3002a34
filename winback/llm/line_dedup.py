"""Line-level deduplication across documents, using only built-in DataFrame functions.

A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. Previously seen keys are
stored as 128-bit hashes in sorted runs. Each batch finds its new keys with a sort-merge anti join
against the existing runs and writes them as a new run. Runs are bucketed by hash, so only the batch
is shuffled, and full levels are compacted to limit the number of runs.
"""

import string
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    lower,
    octet_length,
    percentile_approx,
    posexplode_outer,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from winback.operators.joins import union_all
from winback.runtime import get_shuffle_partitions
from winback.sources import files
from winback.sources.scratch import materialize, make_scratch_path
from winback.sources.versions import Versions

MIN_KEY_LENGTH = 10

_HASH_COLUMN = "line_hash"


def deduplicate_lines(
    docs: DataFrame, *, min_length: int = MIN_KEY_LENGTH, batches: int = 4
) -> DataFrame:
    """Keep each line key of at least ``min_length`` characters only in its lowest ``doc_id``.

    Replaces ``text`` with the remaining lines and adds ``n_lines`` (the original count) and
    ``n_dropped``, overwriting any columns with those names. The first document containing a key
    keeps every occurrence of it. Null or empty text counts as one empty line and is unchanged. Rows
    with the same id count as one document; rows with a null id are neither deduplicated nor
    indexed. Empty input gives empty output. The input is processed through a new index in
    ``batches`` id ranges; the number of batches does not affect the result.
    """
    index = LineIndex(
        docs.sparkSession, make_scratch_path(docs.sparkSession, "lines"), min_length
    )
    lines = materialize(_hash_lines(docs, min_length))
    probabilities = [step / batches for step in range(1, batches + 1)]
    quantiles = (
        lines.agg(percentile_approx("doc_id", probabilities, 100)).first()[0] or []
    )
    first_occurrences = []
    for batch_id, (low, high) in enumerate(
        pairwise([None, *sorted(set(quantiles[:-1])), None])
    ):
        batch = lines if low is None else lines.filter(col("doc_id") > low)
        batch = batch if high is None else batch.filter(col("doc_id") <= high)
        first_occurrences.append(index.claim(batch, str(batch_id)))
    return _drop_duplicate_lines(docs, lines, union_all(first_occurrences))


@dataclass(frozen=True)
class LineIndex:
    """Index of the line keys from all processed batches, stored in ``folder``. Single writer only.

    Each batch's run starts at level 0, and every ``fanout`` runs in a level are compacted into one
    run in the next, so a key is rewritten a logarithmic number of times. Runs are written before
    they are published, so a job can be safely interrupted at any point.
    """

    spark: SparkSession
    folder: str
    min_length: int = MIN_KEY_LENGTH
    fanout: int = 3

    def deduplicate(self, docs: DataFrame, batch_id: str) -> DataFrame:
        """Deduplicate like ``deduplicate_lines``, also dropping lines seen in earlier batches.

        Idempotent for the same documents and ``batch_id``.
        """
        lines = materialize(_hash_lines(docs, self.min_length))
        return _drop_duplicate_lines(docs, lines, self.claim(lines, batch_id))

    def claim(self, lines: DataFrame, batch_id: str) -> DataFrame:
        """Store and return hashes not seen in earlier batches, each with its lowest ``doc_id``."""
        version_log = Versions(self.spark, self.folder)
        latest = version_log.latest()
        initial_state = {
            "buckets": get_shuffle_partitions(self.spark),
            "levels": [[]],
            "batches": {},
        }
        state = latest.content if latest else initial_state
        num_buckets = state["buckets"]
        if batch_id not in state["batches"]:
            levels = self._compacted(state["levels"], num_buckets)
            first_occurrences = lines.groupBy(_HASH_COLUMN).agg(
                F.min("doc_id").alias("doc_id")
            )
            unseen = first_occurrences.repartition(num_buckets, _HASH_COLUMN)
            for run in (run for level in levels for run in level):
                unseen = unseen.join(
                    self._read(run, num_buckets).hint("merge"),
                    _HASH_COLUMN,
                    "left_anti",
                )
            state["batches"][batch_id] = self._write(unseen, num_buckets)
            levels[0].append(state["batches"][batch_id])
            version_log.publish(state | {"levels": levels}, latest)
        return self._read(state["batches"][batch_id], num_buckets)

    def run_counts(self) -> list[int]:
        """Return the number of runs in each level, starting at level 0."""
        latest = Versions(self.spark, self.folder).latest()
        return list(map(len, latest.content["levels"])) if latest else []

    def _compacted(self, levels: list[list[str]], num_buckets: int) -> list[list[str]]:
        if not levels or len(levels[0]) < max(self.fanout, 2):
            return levels
        merged = union_all(self._read(run, num_buckets) for run in levels[0])
        next_level, *higher_levels = levels[1:] or [[]]
        promoted = [
            *next_level,
            self._write(merged.repartition(num_buckets, _HASH_COLUMN), num_buckets),
        ]
        return [[], *self._compacted([promoted, *higher_levels], num_buckets)]

    def _write(self, df: DataFrame, num_buckets: int) -> str:
        """Write a run. Bucketing needs a catalog table; it is external, so DROP keeps the files."""
        run = files.generate_unique_name("line_run")
        writer = df.write.format("parquet").option("path", files.join(self.folder, run))
        writer.bucketBy(num_buckets, _HASH_COLUMN).sortBy(_HASH_COLUMN).saveAsTable(run)
        self.spark.sql(f"DROP TABLE {run}")
        return run

    def _read(self, run: str, num_buckets: int) -> DataFrame:
        table = files.generate_unique_name("line_run")
        location = (
            files.join(self.folder, run).replace("\\", "\\\\").replace("'", "\\'")
        )
        self.spark.sql(
            f"CREATE TABLE {table} ({_HASH_COLUMN} binary, doc_id bigint) USING parquet"
            f" CLUSTERED BY ({_HASH_COLUMN}) SORTED BY ({_HASH_COLUMN}) INTO {num_buckets} BUCKETS"
            f" LOCATION '{location}'"
        )
        df = self.spark.table(table)
        self.spark.sql(f"DROP TABLE {table}")
        return df


def _split_lines(text: Column) -> Column:
    return split(coalesce(text, lit("")), "\n")


def _row_key_columns() -> list[Column]:
    return [
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ]


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the row key, position and key hash of each line whose key meets ``min_length``."""
    trimmed = col("trimmed")
    # ``lower`` is much faster than ``translate``, but they are only equivalent for ASCII.
    key = when(octet_length(trimmed) == length(trimmed), lower(trimmed)).otherwise(
        translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
    )
    return (
        docs.filter(col("doc_id").isNotNull())
        .select(*_row_key_columns(), _split_lines(col("text")).alias("lines"))
        .select(
            "doc_id", "text_hash", posexplode_outer("lines").alias("position", "line")
        )
        .withColumn("trimmed", btrim("line", lit(string.whitespace)))
        .filter(length(trimmed) >= min_length)
        .withColumn(_HASH_COLUMN, unhex(substring(sha2(key, 256), 1, 32)))
        .drop("line", "trimmed")
    )


def _drop_duplicate_lines(
    docs: DataFrame, lines: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    """Remove lines whose hash and ``doc_id`` have no match in ``first_occurrences``.

    Joining on both hash and document avoids skew from lines that appear in most documents.
    """
    dropped = (
        lines.join(first_occurrences, [_HASH_COLUMN, "doc_id"], "left_anti")
        .groupBy("doc_id", "text_hash")
        .agg(collect_set("position").alias("dropped"))
    )
    keyed_docs = docs.select(*_row_key_columns(), struct("*").alias("row"))
    joined = keyed_docs.join(
        dropped.hint("shuffle_hash"), ["doc_id", "text_hash"], "left"
    )
    with_lines = joined.withColumn("lines", _split_lines(col("row.text")))
    retained_positions = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    deduped_text = array_join(
        transform(retained_positions, lambda position: col("lines")[position]), "\n"
    )
    is_unchanged = col("dropped").isNull()
    columns = {name: col("row")[name] for name in docs.columns} | {
        "text": when(is_unchanged, col("row.text")).otherwise(deduped_text),
        "n_lines": size("lines").cast("bigint"),
        "n_dropped": when(is_unchanged, 0).otherwise(size("dropped")).cast("bigint"),
    }
    return with_lines.select(*(column.alias(name) for name, column in columns.items()))
