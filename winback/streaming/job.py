"""Base class for streaming jobs: directory layout, query startup and replay."""

from abc import ABC, abstractmethod
from itertools import zip_longest
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from winback.functions.dates import day_of
from winback.runtime import map_concurrently, count_scan_tasks, stateful_stream_settings
from winback.sources import files, schemas
from winback.sources.batches import split_into_batches
from winback.sources.dated_table import COMPRESSION
from winback.sources.schemas import TableSpec
from winback.sources.scratch import make_scratch_path
from winback.sources.shop import Shop

# A backlog is processed in micro-batches of roughly this size.
MAX_BYTES_PER_BATCH = 256 * 1024**3

REPLAY_DELIVERIES = 3


class StreamJob(ABC):
    """Streams files from ``<stream_dir>/inbox/<table>`` into tables under ``<stream_dir>/<name>``.

    The checkpoint is stored alongside the output tables, so a restarted job resumes where it
    stopped. ``shop`` supplies the static lookup tables. Stored events are partitioned by
    ``grain``, 'day' or 'month', which must not change for a given ``stream_dir``.
    """

    name: ClassVar[str]
    feeds: ClassVar[tuple[TableSpec, ...]]
    keeps_state: ClassVar[bool] = False

    def __init__(self, shop: Shop, stream_dir: str, grain: str = "day") -> None:
        self.grain = grain
        self.shop = shop
        self.spark = shop.spark
        self.stream_dir = stream_dir

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the output stream from the input streams, one per entry in ``feeds``."""
        [stream] = streams
        return stream

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, because a failed batch is retried."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last stored micro-batch."""

    def inbox(self, feed: TableSpec) -> str:
        """Return the input directory for a feed's Parquet files."""
        return files.join(self.stream_dir, "inbox", feed.name)

    def path(self, name: str) -> str:
        """Return the path of ``name`` under this job's output directory."""
        return files.join(self.stream_dir, self.name, name)

    def start(
        self, interval: str | None = None, partitions: int | None = None
    ) -> StreamingQuery:
        """Start the streaming query.

        With a trigger ``interval`` such as '1 minute' it runs indefinitely; otherwise it stops once
        the available files are processed.

        Every state partition adds overhead to each micro-batch, and the count is fixed on first
        start. ``partitions`` lowers it from the session's shuffle partition count.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(*map(self._arriving, self.feeds))
            .writeStream.outputMode("update" if self.keeps_state else "append")
            .option("checkpointLocation", self.path("checkpoint"))
            .trigger(**trigger)
            .foreachBatch(self.store)
        )
        if not self.keeps_state:
            return writer.start()
        with stateful_stream_settings(self.spark, partitions):
            return writer.start()

    def drain(self, partitions: int | None = None) -> None:
        """Process all available files, then stop."""
        self.start(partitions=partitions).awaitTermination()

    def deliver(self, feed: TableSpec, df: DataFrame) -> None:
        """Append ``df`` to a feed's inbox as Parquet files."""
        df.write.mode("append").parquet(self.inbox(feed), compression=COMPRESSION)

    def replay(self, deliveries: int = REPLAY_DELIVERIES) -> None:
        """Replay the full source tables through the stream, restarting it for each delivery."""
        feed_batches = map_concurrently(
            self.spark, lambda feed: self._cut(feed, deliveries), self.feeds
        )
        cores = self.spark.sparkContext.defaultParallelism
        partitions = max(
            cores, *(count_scan_tasks(self.shop.read(feed)) for feed in self.feeds)
        )
        for delivery in zip_longest(*feed_batches):
            pending = [
                (feed, df) for feed, df in zip(self.feeds, delivery) if df is not None
            ]
            map_concurrently(
                self.spark, lambda feed_and_df: self.deliver(*feed_and_df), pending
            )
            self.drain(partitions)

    @classmethod
    def run(cls, shop: Shop, stream_dir: str | None) -> DataFrame:
        """Process the available files in the inbox of ``stream_dir`` and return the result.

        Without ``stream_dir``, replay the shop's tables in a scratch directory. Replays partition
        by month: each delivery spans many months, so daily partitions would produce small files.
        """
        if stream_dir:
            job = cls(shop, stream_dir)
            job.drain()
        else:
            job = cls(shop, make_scratch_path(shop.spark, "stream"), grain="month")
            job.replay()
        return job.read()

    def _arriving(self, feed: TableSpec) -> DataFrame:
        files.make_folder(self.spark, self.inbox(feed))
        reader = self.spark.readStream.schema(feed.delivered_schema)
        return reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH).parquet(
            self.inbox(feed)
        )

    def _cut(self, feed: TableSpec, deliveries: int) -> list[DataFrame]:
        """Split a table into batches in approximate arrival order, inferred from its columns."""
        df = self.shop.read(feed)
        if schemas.BATCH_DATE in df.columns:
            arrival_key = df[schemas.BATCH_DATE]
        elif feed.columns[feed.key[0]] == "bigint":
            arrival_key = df[feed.key[0]]
        else:
            arrival_key = day_of(feed.date_column)
        with_arrival = df.withColumn("arrival", arrival_key)
        batches = split_into_batches(with_arrival, "arrival", deliveries)
        return [
            with_arrival.filter(batch.contains).drop("arrival") for batch in batches
        ]
