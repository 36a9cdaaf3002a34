"""Spark session setup and runtime helpers shared by all layers."""

import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 12

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Per-customer state outgrows the heap, so keep it on disk in RocksDB with changelog checkpointing.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_settings_lock = threading.Lock()


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master and resources come from ``settings`` or ``spark-submit``."""
    builder = SparkSession.builder.appName("winback")
    return builder.config(map=SESSION_DEFAULTS | (settings or {})).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


@contextmanager
def stateful_stream_settings(
    spark: SparkSession, max_partitions: int | None
) -> Iterator[None]:
    """Temporarily apply the settings for starting a stateful streaming query.

    Caps shuffle partitions at ``max_partitions`` and uses RocksDB unless a state store is set.
    """
    with _settings_lock, ExitStack() as stack:
        original = get_shuffle_partitions(spark)
        stack.callback(spark.conf.set, _SHUFFLE_PARTITIONS, original)
        spark.conf.set(_SHUFFLE_PARTITIONS, min(original, max_partitions or original))
        for name, value in STATE_STORE_DEFAULTS.items():
            if spark.conf.get(name, None) is None:
                stack.callback(spark.conf.unset, name)
                spark.conf.set(name, value)
        yield


def count_scan_tasks(df: DataFrame) -> int:
    """Return the number of tasks that scan a stored table. Does not trigger a job."""
    return df.rdd.getNumPartitions()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a stored table is within the broadcast threshold. Does not trigger a job."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def repartition_if_needed(df: DataFrame, source: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores if ``source`` has fewer scan tasks than cores.

    A small file can feed expensive downstream work. A large table already has enough partitions.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if count_scan_tasks(source) < cores else df


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small ones don't leave executors idle.

    Results keep the order of ``items``. Each action inherits the caller's job group and tags.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow to avoid a Python worker."""
    struct = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(struct.names)
    }
    return spark.createDataFrame(pa.table(columns), struct)
