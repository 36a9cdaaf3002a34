"""Mix data sources to target weights, using only built-in DataFrame functions.

Each source is assigned a target word count. It contributes as many full epochs as fit, followed by
a weighted sample without replacement: documents are sorted by an exponential key divided by their
quality and selected until the target is met (Efraimidis and Spirakis, "Weighted Random Sampling
with a Reservoir", 2006). Keys are derived from hashes, so reruns and task retries are deterministic.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    isnull,
    least,
    length,
    lit,
    log,
    nanvl,
    regexp_count,
    row_number,
    sha2,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from winback.defaults import SEED
from winback.llm.lookups import can_broadcast
from winback.runtime import get_shuffle_partitions
from winback.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Quality scores are clamped to this range; missing scores default to the minimum.
MIN_QUALITY = 1e-6
MAX_QUALITY = 1e6


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    Attributes:
        weights: A mapping of source to weight, which excludes unlisted sources, or a sequence of
            weights cycled over the sources in code point order, nulls last.
        budget: Target word count of the mix, as a multiple of the input word count.
        max_epochs: Maximum passes over a source. Any shortfall is redistributed to other sources.
        seed: Random seed for sampling.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (3, 1, 2)
    budget: float = 1.5
    max_epochs: int = 2
    seed: int = SEED

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_epochs) < 0:
            raise ValueError(f"{self} needs weights, and nothing in it may be negative")


def text_quality_score() -> Column:
    """Score ``text`` from 0 to 1, penalizing its fraction of digits, punctuation and symbols."""
    symbol_count = regexp_count("text", lit(r"[!-@\[-`{-~]"))
    return F.pow(1 - try_divide(symbol_count, length("text")), 4)


def plan_mix(
    docs: DataFrame, config: MixConfig = MixConfig(), quality: Column | None = None
) -> DataFrame:
    """Compute each row's copy count, favouring high ``quality`` (default: ``text_quality_score``).

    Returns ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target``,
    ``copies``, ``taken`` (words contributed) and ``row_hash``. Each source is within half a
    document of its target. Null or empty text has size 0, and a null source is treated like any
    other. Rows with the same id, source and text are all counted and get the same copy count; null
    ids are allowed. Other columns are ignored, and empty input gives an empty plan.
    """
    keyed = _with_sampling_keys(docs, config.seed, quality).drop("row")
    return _with_copy_counts(materialize(keyed), config).select(
        *("doc_id", "source", "size", "source_size", "target", "copies"),
        (col("size") * col("copies")).alias("taken"),
        "row_hash",
    )


def mix(
    docs: DataFrame, config: MixConfig = MixConfig(), quality: Column | None = None
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, each repeated according to ``plan_mix``.

    A source's sample is all its rows up to a cutoff key. Unless there are too many sources, the
    cutoffs are broadcast and applied map-side, so no text is shuffled. ``docs`` is read twice, so
    ``quality`` must be deterministic.
    """
    keyed = _with_sampling_keys(docs, config.seed, quality)
    plan = _with_copy_counts(materialize(keyed.drop("row")), config)
    sort_key = struct("key", "row_hash")
    # Digests have a fixed size, so the source count bounds the broadcast size in bytes.
    source_digest = unhex(sha2(col("source").cast("string"), 256))
    cutoff = F.max(when(col("copies") > col("epochs"), sort_key)).alias("last")
    cutoffs = materialize(
        plan.groupBy(source_digest.alias("source_digest"), "epochs").agg(cutoff)
    )
    if can_broadcast(cutoffs):
        is_sampled = coalesce(sort_key <= col("last"), lit(False)).cast("int")
        with_cutoffs = keyed.join(
            broadcast(cutoffs), source_digest.eqNullSafe(col("source_digest"))
        )
        with_copies = with_cutoffs.withColumn("copies", col("epochs") + is_sampled)
    else:
        copy_counts = plan.groupBy("row_hash", "key", "doc_id").agg(
            F.max("copies").alias("copies")
        )
        with_copies = _join_null_safe(
            keyed, copy_counts.hint("shuffle_hash"), "row_hash", "key", "doc_id"
        )
    return with_copies.withColumn(
        "copy", explode(array_repeat(lit(0), "copies"))
    ).select("row.*")


def _with_copy_counts(keyed: DataFrame, config: MixConfig) -> DataFrame:
    """Add each row's ``copies``, and its source's size, ``target`` and complete ``epochs``."""
    bins = materialize(
        keyed.groupBy("source", "bin").agg(F.sum("size").alias("bin_size"))
    )
    sources = bins.groupBy("source").agg(F.sum("bin_size").alias("source_size"))
    targets = _with_targets(materialize(_with_weights(sources, config.weights)), config)

    # Compute prefix sums across bins and then within each bin, so no task sorts a whole source.
    cumulative_size = F.sum("bin_size").over(
        Window.partitionBy("source").orderBy("bin")
    )
    offsets = bins.withColumn("offset", cumulative_size - col("bin_size"))
    with_offsets = _join_null_safe(
        keyed, _join_null_safe(offsets, targets, "source"), "source", "bin"
    )
    bin_window = Window.partitionBy("source", "bin").orderBy("key", "row_hash")
    tie_window = bin_window.rangeBetween(Window.currentRow, Window.currentRow)
    midpoint = (
        col("offset")
        + F.sum("size").over(bin_window)
        - F.sum("size").over(tie_window) / 2
    )
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0)).cast("int")
    is_sampled = midpoint < col("target") - epochs * col("source_size")
    return with_offsets.withColumns(
        {"epochs": epochs, "copies": epochs + is_sampled.cast("int")}
    )


def _row_hash(seed: int) -> Column:
    # xxhash64 skips nulls, so the flag distinguishes a null source from a null text.
    return xxhash64(lit(seed), "doc_id", "source", isnull("source"), "text")


def _with_sampling_keys(
    docs: DataFrame, seed: int, quality: Column | None
) -> DataFrame:
    """Return each ``row`` with its word count, sampling key and log-scale key ``bin``.

    The log of the key has a density of at most 1/e for any quality distribution. Each log unit has
    one bin per shuffle partition, so even with one source a bin is smaller than an average partition.
    """
    quality = text_quality_score() if quality is None else quality
    filled_quality = coalesce(nanvl(quality.cast("double"), lit(0.0)), lit(0.0))
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
    scored = docs.select(
        "doc_id",
        "source",
        word_count.cast("bigint").alias("size"),
        least(greatest(filled_quality, lit(MIN_QUALITY)), lit(MAX_QUALITY)).alias(
            "quality"
        ),
        _row_hash(seed).alias("row_hash"),
        struct("*").alias("row"),
    )
    uniform = (shiftrightunsigned("row_hash", 12) + 0.5) / float(1 << 52)
    keyed = scored.withColumn("key", -log(uniform) / col("quality")).drop("quality")
    return keyed.withColumn(
        "bin", floor(log("key") * get_shuffle_partitions(docs.sparkSession))
    )


def _with_weights(sources: DataFrame, weights: Mapping | Sequence[float]) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = [
            when(col("source").eqNullSafe(name), float(w))
            for name, w in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    # Sources can have high cardinality (e.g. web hosts), so number them per range partition.
    partitioned = sources.repartitionByRange(asc_nulls_last("source"))
    partitioned = materialize(partitioned.withColumn("range", spark_partition_id()))
    offset = F.sum("count").over(Window.orderBy("range")) - col("count")
    partition_offsets = (
        partitioned.groupBy("range").count().select("range", offset.alias("earlier"))
    )
    local_rank = row_number().over(
        Window.partitionBy("range").orderBy(asc_nulls_last("source"))
    )
    weight_idx = ((col("earlier") + local_rank - 1) % len(weights)).cast("int")
    weight = array(*(lit(float(weight)) for weight in weights))[weight_idx]
    with_offsets = partitioned.join(broadcast(partition_offsets), "range")
    return with_offsets.select("source", "source_size", weight.alias("weight"))


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the word budget by weighted water-filling, capping each source at ``max_epochs``."""
    size = col("source_size")
    weight = col("weight")
    cap = (config.max_epochs * size).cast("double")
    level = 0.0
    while level < math.inf:
        is_capped = (weight > 0) & (cap <= weight * level)
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum(size), F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        ).first()
        remaining_budget = config.budget * (total_words or 0) - (capped_words or 0)
        next_level = remaining_budget / uncapped_weight if uncapped_weight else math.inf
        if next_level <= level:
            break
        level = next_level
    target = when(weight > 0, least(cap, weight * level)).otherwise(0.0)
    return sources.select("source", "source_size", target.alias("target"))


def _join_null_safe(left: DataFrame, right: DataFrame, *on: str) -> DataFrame:
    right_aliases = {name: f"their_{name}" for name in on}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions).drop(
        *right_aliases.values()
    )
