"""Streaming jobs that deduplicate product views and join them to sessions."""

from datetime import date

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode_outer,
    floor,
    greatest,
    lit,
    sequence,
    unix_date,
    when,
)

from winback.functions.dates import MICROS_PER_MINUTE, day_of
from winback.operators import visits
from winback.operators.coercion import drop_internal_columns
from winback.operators.joins import salted_join, union_all
from winback.operators.skew import find_hot_keys
from winback.runtime import map_concurrently
from winback.sources.dated_table import PARTITION_GRAINS, DatePartitionedTable
from winback.sources.schemas import SESSIONS, VIEWS
from winback.sources.scratch import materialize
from winback.sources.shop import Shop
from winback.streaming.job import StreamJob

# The rare sessions spanning more days than this go in the null partition, which every batch reads.
MAX_BUCKETED_SESSION_DAYS = 62

_SESSION_KEYS = ("session_id", "customer_id")


class ViewsIngest(StreamJob):
    """Deduplicates and appends views, including late arrivals, and flags unknown products."""

    name = "views_ingest"
    feeds = (VIEWS,)

    @property
    def table(self) -> DatePartitionedTable:
        """The output table of ingested views."""
        extra_columns = {"view_date": "date", "known_product": "boolean"}
        return DatePartitionedTable.for_spec(
            self.spark, self.path("views"), VIEWS, self.grain, **extra_columns
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        products = self.shop.products.select(
            "product_id", lit(True).alias("known_product")
        )
        new_views = self.table.missing(drop_internal_columns(batch))
        hot_keys = find_hot_keys(batch, ["product_id"])
        joined = salted_join(new_views, products, hot_keys, by=VIEWS.key, how="left")
        flagged_views = joined.fillna({"known_product": False})
        self.table.append(
            flagged_views.withColumn("view_date", day_of("view_timestamp"))
        )

    def read(self) -> DataFrame:
        return self.table.read()


class SessionViewJoin(StreamJob):
    """Incrementally joins views to sessions, regardless of which side arrives first.

    Both sides are deduplicated and stored with their batch ID, and each micro-batch appends the
    matches in which either side is new. A session is written to every date partition it spans, so
    a batch reads only the partitions it affects, filtered to its own session keys.
    """

    name = "session_views"
    feeds = (VIEWS, SESSIONS)

    def __init__(self, shop: Shop, stream_dir: str, grain: str = "day") -> None:
        super().__init__(shop, stream_dir, grain)

        def make_table(
            name: str, columns: dict[str, str], key: tuple, date_column: str
        ) -> DatePartitionedTable:
            return DatePartitionedTable(
                self.spark,
                self.path(name),
                columns,
                key,
                date_column,
                _SESSION_KEYS,
                grain,
            )

        # Distinct sessions can share an ID, so the deduplication key includes every column.
        session_dedup_key = tuple(SESSIONS.columns)
        view_columns = {**VIEWS.columns, "view_batch": "int"}
        session_columns = {**SESSIONS.columns, "filed_on": "date", "visit_batch": "int"}
        match_columns = {**VIEWS.columns, **SESSIONS.columns, "match_batch": "int"}
        self.views = make_table("views", view_columns, VIEWS.key, "view_timestamp")
        self.visits = make_table(
            "visits", session_columns, (*session_dedup_key, "filed_on"), "filed_on"
        )
        self.matches = make_table(
            "matches", match_columns, (*VIEWS.key, *session_dedup_key), "view_timestamp"
        )

    def transform(self, *streams: DataFrame) -> DataFrame:
        return union_all(streams)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        tagged_batch = batch.withColumns(
            dict.fromkeys(["view_batch", "visit_batch"], lit(batch_id))
        )
        is_view = col("view_id").isNotNull()
        pending_writes = [
            (self.views, tagged_batch.filter(is_view)),
            (
                self.visits,
                _explode_sessions_by_period(tagged_batch.filter(~is_view), self.grain),
            ),
        ]

        def append_new_rows(
            table_and_df: tuple[DatePartitionedTable, DataFrame],
        ) -> set[date | None]:
            table, df = table_and_df
            # Filters and projections are not pushed down to a micro-batch's source files, so each
            # pass would decode both feeds in full. DISK_ONLY uses no storage memory, and lost
            # partitions are recomputed from the source.
            cached_df = df.select(*table.columns).persist(StorageLevel.DISK_ONLY)
            try:
                periods = table.periods_of(cached_df)
                table.append_missing(cached_df, periods=periods)
            finally:
                cached_df.unpersist()
            return periods

        self._match(
            batch_id, *map_concurrently(self.spark, append_new_rows, pending_writes)
        )

    def _match(
        self,
        batch_id: int,
        view_periods: set[date | None],
        session_periods: set[date | None],
    ) -> None:
        """Append a batch's new matches, given the partition dates of its views and sessions."""

        def may_match(period: date | None) -> bool:
            return (
                period in view_periods
                or period in session_periods
                or None in session_periods
            )

        view_batch = col("view_batch")
        session_batch = col("visit_batch")
        new_views = self.views.read(view_periods.__contains__).filter(
            view_batch == batch_id
        )
        new_sessions = self.visits.read(session_periods.__contains__).filter(
            session_batch == batch_id
        )
        views, sessions = new_views, new_sessions
        if batch_id > 0:
            candidate_views = self.views.read(
                lambda period: period in session_periods or None in session_periods
            )
            candidate_sessions = self.visits.read({*view_periods, None}.__contains__)
            old_views = _filter_to_matching_sessions(
                candidate_views.filter(view_batch < batch_id), new_sessions
            )
            old_sessions = _filter_to_matching_sessions(
                candidate_sessions.filter(session_batch < batch_id), new_views
            )
            # Materialize because the views are read twice: for hot key detection and for the join.
            views = new_views.unionByName(materialize(old_views))
            sessions = new_sessions.unionByName(old_sessions)

        is_current_batch = col("match_batch") == batch_id
        new_matches = (
            visits.join_views_to_visits(views, sessions.drop("filed_on").distinct())
            .withColumn("match_batch", greatest(view_batch, session_batch))
            .filter(is_current_batch)
        )
        # Matches with this batch ID exist only if an earlier attempt at the batch failed.
        existing_matches = self.matches.read(may_match).filter(is_current_batch)
        self.matches.append(
            new_matches
            if existing_matches.isEmpty()
            else self.matches.without(new_matches, existing_matches)
        )

    def read(self) -> DataFrame:
        return self.matches.read().select(
            "view_id",
            "session_id",
            "customer_id",
            "product_id",
            "view_timestamp",
            "session_start",
            "device_type",
            "referrer_source",
        )


def stream_views_ingest(
    spark: SparkSession, data_dir: str, *, stream_dir: str | None = None
) -> DataFrame:
    """Ingest and deduplicate product views as they arrive, flagging views of unknown products."""
    return ViewsIngest.run(Shop.from_folder(spark, data_dir), stream_dir)


def stream_session_views(
    spark: SparkSession, data_dir: str, *, stream_dir: str | None = None
) -> DataFrame:
    """Join the view and session streams to enrich each view with its device and referrer."""
    return SessionViewJoin.run(Shop.from_folder(spark, data_dir), stream_dir)


def _explode_sessions_by_period(sessions: DataFrame, grain: str) -> DataFrame:
    """Explode each session into one row per period it spans, with the period in ``filed_on``.

    Sessions spanning more than ``MAX_BUCKETED_SESSION_DAYS`` get one row with a null ``filed_on``.
    """
    start_date = day_of("session_start")
    days_to_end = floor(
        visits.visit_end_micros() / (24 * 60 * MICROS_PER_MINUTE)
    ) - unix_date(start_date)
    offsets = sequence(lit(0), greatest(days_to_end, lit(0)).cast("int"))
    periods = F.transform(
        offsets, lambda offset: PARTITION_GRAINS[grain](start_date + offset)
    )
    partition_dates = when(
        days_to_end < MAX_BUCKETED_SESSION_DAYS, array_distinct(periods)
    )
    sessions_with_start = sessions.filter(start_date.isNotNull())
    return sessions_with_start.withColumn("filed_on", explode_outer(partition_dates))


def _filter_to_matching_sessions(
    existing_df: DataFrame, new_df: DataFrame
) -> DataFrame:
    return existing_df.join(
        new_df.select(*_SESSION_KEYS).distinct(), list(_SESSION_KEYS), "left_semi"
    )
