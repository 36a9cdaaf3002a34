"""Streaming jobs that maintain one row per customer: churn flags and lifetime-value features.

The aggregates are order-independent, so late rows give the same result as on-time rows. Each
micro-batch emits the full updated row for every changed customer, making the upsert idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from winback.functions.dates import days_between
from winback.functions.numbers import MONEY_TYPE, sum_money
from winback.functions.risk import at_risk_flag, churned
from winback.operators import purchases
from winback.operators.churn import get_analysis_date
from winback.sources.keyed_table import KeyedTable
from winback.sources.schemas import ORDERS, PURCHASES
from winback.sources.shop import Shop
from winback.streaming.job import StreamJob

FEATURE_COLUMNS = {
    "customer_id": "bigint",
    "purchase_count": "bigint",
    "amount_sum": MONEY_TYPE,
    "eco_product_ratio": "double",
    "sustainability_engagement": "double",
    "first_purchase_date": "date",
    "last_purchase_date": "date",
    "gap_mean": "double",
    "gap_std": "double",
}


class CustomerRecency(StreamJob):
    """Maintains each customer's latest order date.

    Flags are computed at read time, so inactive customers' rows never need to be rewritten.
    """

    name = "customer_recency"
    feeds = (ORDERS,)
    keeps_state = True

    @property
    def table(self) -> KeyedTable:
        """The output table of last order dates, keyed by customer."""
        columns = {"customer_id": "bigint", "last_order_date": "date"}
        return KeyedTable(
            self.spark, self.path("last_orders"), columns, ("customer_id",)
        )

    def transform(self, *streams: DataFrame) -> DataFrame:
        [orders] = streams
        return (
            orders.dropna(subset=["customer_id", "order_date"])
            .filter(col("order_value") >= 0)
            .groupBy("customer_id")
            .agg(F.max("order_date").alias("last_order_date"))
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch)

    def read(self) -> DataFrame:
        customers = self.table.read()
        recency_days = days_between("last_order_date", get_analysis_date(customers))
        flags = {
            "at_risk_recency": at_risk_flag(recency_days),
            "churned": churned(recency_days),
        }
        return customers.withColumns({"days_since_last_order": recency_days, **flags})


class PurchaseAggregates(StreamJob):
    """Maintains each customer's spend, sustainability and purchase interval features."""

    name = "purchase_aggregates"
    feeds = (PURCHASES,)
    keeps_state = True

    @property
    def table(self) -> KeyedTable:
        """The output table of features, keyed by customer."""
        return KeyedTable(
            self.spark, self.path("features"), FEATURE_COLUMNS, ("customer_id",)
        )

    def transform(self, *streams: DataFrame) -> DataFrame:
        [purchase_stream] = streams
        return purchase_stream.groupBy("customer_id").agg(
            count("*").alias("purchase_count"),
            sum_money("purchase_amount").alias("amount_sum"),
            avg("is_eco_product").alias("eco_product_ratio"),
            purchases.mean_sustainability().alias("sustainability_engagement"),
            F.min("purchase_date").alias("first_purchase_date"),
            F.max("purchase_date").alias("last_purchase_date"),
            purchases.gap_mean().alias("gap_mean"),
            purchases.gap_std().alias("gap_std"),
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch)

    def read(self) -> DataFrame:
        return self.table.read()


def stream_customer_recency(
    spark: SparkSession, data_dir: str, *, stream_dir: str | None = None
) -> DataFrame:
    """Update each customer's at-risk and churned flags as orders arrive."""
    return CustomerRecency.run(Shop.from_folder(spark, data_dir), stream_dir)


def stream_purchase_aggregates(
    spark: SparkSession, data_dir: str, *, stream_dir: str | None = None
) -> DataFrame:
    """Update each customer's lifetime-value features as purchases arrive, including late ones."""
    return PurchaseAggregates.run(Shop.from_folder(spark, data_dir), stream_dir)
