"""Streaming data quality checks on incoming orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, sign, when

from winback.functions.numbers import to_flag
from winback.operators import checks
from winback.sources.keyed_table import KeyedTable
from winback.sources.schemas import BATCH_DATE, ORDERS
from winback.sources.shop import Shop
from winback.streaming.job import StreamJob


class OrderQualityMonitor(StreamJob):
    """Maintains running row and violation counts per batch date.

    The table records the last committed batch ID, so a retried micro-batch is not counted twice.
    """

    name = "order_quality"
    feeds = (ORDERS,)

    @property
    def table(self) -> KeyedTable:
        """The output table of row and violation counts, keyed by batch date."""
        count_columns = dict.fromkeys(
            ["row_count", *checks.order_violation_conditions()], "bigint"
        )
        columns = {"batch_date": "date", **count_columns}
        return KeyedTable(self.spark, self.path("tally"), columns, ("batch_date",))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        table = self.table
        conditions = checks.order_violation_conditions()
        if batch_id <= table.progress().get("last_batch", -1):
            return
        # Pre-aggregate on the values the checks use, so high-volume customers don't skew the join.
        grouped_orders = batch.groupBy(
            col(BATCH_DATE).alias("batch_date"),
            "customer_id",
            "order_date",
            sign("order_value").alias("order_value"),
        )
        batch_counts = checks.with_registration(
            grouped_orders.count(), self.shop.customers
        ).select(
            "batch_date",
            col("count").alias("row_count"),
            *(
                (to_flag(condition) * col("count")).alias(name)
                for name, condition in conditions.items()
            ),
        )
        sums = (F.sum(name).alias(name) for name in ("row_count", *conditions))
        totals = batch_counts.unionByName(table.read()).groupBy("batch_date").agg(*sums)
        table.upsert(totals, last_batch=batch_id)

    def read(self) -> DataFrame:
        no_violations = greatest(*checks.order_violation_conditions()) == 0
        return self.table.read().withColumn(
            "status", when(no_violations, "PASS").otherwise("FAIL")
        )


def stream_order_quality(
    spark: SparkSession, data_dir: str, *, stream_dir: str | None = None
) -> DataFrame:
    """Validate orders as they arrive and maintain running violation counts per batch date."""
    return OrderQualityMonitor.run(Shop.from_folder(spark, data_dir), stream_dir)
