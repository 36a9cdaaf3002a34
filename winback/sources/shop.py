"""Storage-agnostic access to the shop's tables."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from winback.sources import files, schemas
from winback.sources.schemas import TableSpec


def _table(spec: TableSpec) -> property:
    return property(lambda shop: shop.read(spec), doc=f"The ``{spec.name}`` table.")


@dataclass(frozen=True)
class Shop:
    """The shop's tables. Each is read lazily on access, so unused tables need not exist."""

    spark: SparkSession
    read: Callable[[TableSpec], DataFrame]

    customers = _table(schemas.CUSTOMERS)
    status_history = _table(schemas.STATUS_HISTORY)
    orders = _table(schemas.ORDERS)
    order_items = _table(schemas.ORDER_ITEMS)
    returns = _table(schemas.RETURNS)
    products = _table(schemas.PRODUCTS)
    pricing = _table(schemas.PRICING)
    promotions = _table(schemas.PROMOTIONS)
    sessions = _table(schemas.SESSIONS)
    views = _table(schemas.VIEWS)
    emails = _table(schemas.EMAILS)
    purchases = _table(schemas.PURCHASES)
    campaign_costs = _table(schemas.CAMPAIGN_COSTS)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Self:
        """Create a shop that reads ``<folder>/<table>.parquet`` using the raw feed schemas."""

        def read_table(spec: TableSpec) -> DataFrame:
            path = files.join(folder, f"{spec.name}.parquet")
            return spark.read.schema(spec.delivered_schema).parquet(path)

        return cls(spark, read_table)
