"""The master extract: customers, orders, lines, products, prices and promotions in one table.

The price join fans out rows, so it runs last to avoid shuffling the expanded data. Hot customer,
order and product keys are salted. Consecutive joins never share a join key, so adaptive query
execution (AQE) can split the skew that salting cannot: null keys and heavily duplicated rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, struct, when

from winback.operators.joins import find_unmatched_parent_keys, salted_join, union_all
from winback.operators.prices import attach_price_in_effect
from winback.operators.skew import HotKeys, find_hot_keys
from winback.runtime import fits_broadcast, map_concurrently, repartition_if_needed
from winback.sources.schemas import EXTRACT_COLUMNS, ORDER_ITEMS
from winback.sources.scratch import materialize
from winback.sources.shop import Shop

_ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_date",
    "order_value",
    "order_status",
    "promotion_id",
)
_LINE_COLUMNS = ("order_id", "quantity", "unit_price")
_PRODUCT_COLUMNS = ("category", "price_tier", "base_price")
_PRICE_COLUMNS = ("effective_date", "price", "pricing_strategy", "price_end_date")


class _SkewedKeys(NamedTuple):
    """Hot join keys: customers by order count, and orders and products by line count."""

    customers: HotKeys
    orders: HotKeys
    products: HotKeys


def build_extract(shop: Shop) -> DataFrame:
    """Build the extract with one row per customer, order line and historical product price.

    No cleaning is applied, and unmatched rows are kept with nulls (left join semantics).
    """
    hot_keys = _find_skewed_keys(shop)
    catalog = _build_priced_catalog(shop)
    # A shuffle join redistributes the rows anyway, so only repartition ahead of a broadcast join.
    unpriced = _build_unpriced_extract(
        shop, shop.order_items, hot_keys, spread=fits_broadcast(catalog)
    )
    priced = salted_join(
        unpriced, catalog, hot_keys.products, by=ORDER_ITEMS.key, how="left"
    )
    return priced.select(*EXTRACT_COLUMNS)


def build_extract_asof(shop: Shop) -> DataFrame:
    """Like ``build_extract``, but join each line only to the price in effect on its order date."""
    hot_keys = _find_skewed_keys(shop)
    unpriced = _build_unpriced_extract(
        shop, _join_lines_to_products(shop, hot_keys), hot_keys
    )
    priced = attach_price_in_effect(unpriced, shop.pricing, hot_keys.products)
    return priced.select(*EXTRACT_COLUMNS)


def deduplicate_with_counts(extract: DataFrame) -> DataFrame:
    """Return a *counted extract*: each row represents ``copies`` rows, ``variants`` of them distinct.

    Only exact duplicates are merged here, so ``variants`` is always 1. Partitioning by customer
    co-locates the near-identical rows of an order line, which improves compression. Rows of hot
    customers are instead aggregated map-side and then shuffled on all columns.
    """
    is_hot_key = find_hot_keys(extract, ["customer_id"]).matches
    if is_hot_key is None:
        parts = [extract.repartition("customer_id")]
    else:
        parts = [
            extract.filter(~is_hot_key).repartition("customer_id"),
            extract.filter(is_hot_key),
        ]
    row_count = count("*").alias("copies")
    deduplicated = union_all(
        part.groupBy(*extract.columns).agg(row_count) for part in parts
    )
    return deduplicated.withColumn("variants", lit(1))


def build_counted_extract(shop: Shop) -> DataFrame:
    """Build a counted extract without the price columns, avoiding join fan-out.

    Jobs that only aggregate the extract get the same results from about one row per order line,
    regardless of how many prices a product has had or how many duplicates an order has.
    """
    return BundledExtract.of(shop).counted.drop("owner", *_PRICE_COLUMNS)


def build_weighted_null_patterns(shop: Shop) -> DataFrame:
    """Build rows with the extract's null patterns, each representing ``copies`` extract rows.

    A product's prices that share a null pattern are collapsed into one row before the join.
    """
    hot_keys = _find_skewed_keys(shop)
    by_pattern = _get_prices(shop).groupBy("product_id", *map(isnull, _PRICE_COLUMNS))
    prices = by_pattern.agg(
        *(F.min(name).alias(name) for name in _PRICE_COLUMNS),
        count("*").alias("copies"),
    )
    unpriced = _build_unpriced_extract(
        shop, _join_lines_to_products(shop, hot_keys), hot_keys
    )
    priced = salted_join(
        unpriced, prices, hot_keys.products, by=ORDER_ITEMS.key, how="left"
    )
    return priced.select(*EXTRACT_COLUMNS, "copies").fillna(1, ["copies"])


@dataclass(frozen=True)
class BundledExtract:
    """A counted extract that defers the price fan-out so rows can be filtered first.

    Attributes:
        counted: The counted rows. A row with an ``owner`` represents all that product's ``own_prices``.
        own_prices: The distinct prices not shared with another product that has the same attributes.
        hot_products: The hot product keys, by order line count.
    """

    counted: DataFrame
    own_prices: DataFrame
    hot_products: HotKeys

    @classmethod
    def of(cls, shop: Shop) -> Self:
        """Build the extract, pre-aggregating identical orders, lines and prices before joining."""
        hot_keys, (bundles, own_prices) = _find_skewed_keys(shop), _build_price_bundles(
            shop
        )
        lines = (
            salted_join(
                shop.order_items,
                bundles,
                hot_keys.products,
                by=ORDER_ITEMS.key,
                how="left",
            )
            .fillna(1, ["variants", "prices"])
            .groupBy(
                *_LINE_COLUMNS, *_PRODUCT_COLUMNS, "owner", *_PRICE_COLUMNS, "variants"
            )
            .agg(F.sum("prices").alias("line_rows"))
        )
        orders = shop.orders.groupBy(*_ORDER_COLUMNS).agg(
            count("*").alias("order_rows")
        )
        joined = _join_customers(
            shop, orders, lines, hot_keys, line_key=(*_LINE_COLUMNS, "owner")
        )
        row_count = (col("order_rows") * col("line_rows")).alias("copies")
        filled = joined.fillna(1, ["variants", "line_rows", "order_rows"])
        counted_extract = filled.select(
            *EXTRACT_COLUMNS, "owner", row_count, "variants"
        )
        return cls(counted_extract, own_prices, hot_keys.products)

    def distinct_rows(self, counted_extract: DataFrame) -> DataFrame:
        """Expand a subset of ``self.counted`` into the distinct extract rows it represents."""
        bundled = counted_extract.withColumnRenamed("owner", "product_id")
        priced = salted_join(
            bundled, self.own_prices, self.hot_products, by=_LINE_COLUMNS, how="left"
        )
        price_cols = {name: coalesce(f"offer.{name}", name) for name in _PRICE_COLUMNS}
        return priced.withColumns(price_cols).select(*EXTRACT_COLUMNS)


def _find_skewed_keys(shop: Shop) -> _SkewedKeys:
    items = shop.order_items
    table_keys = [
        (shop.orders, ["customer_id"]),
        (items, ["order_id"]),
        (items, ["product_id"]),
    ]
    return _SkewedKeys(
        *map_concurrently(shop.spark, lambda args: find_hot_keys(*args), table_keys)
    )


def _get_prices(shop: Shop) -> DataFrame:
    return shop.pricing.withColumnRenamed("end_date", "price_end_date")


def _build_priced_catalog(shop: Shop) -> DataFrame:
    """Pre-join products to their prices, so order lines need only one shuffle to join both.

    The result is materialized so Spark has accurate size statistics and can still split a skewed join.
    """
    catalog = shop.products.join(_get_prices(shop), "product_id", "left")
    return materialize(catalog.select("product_id", *_PRODUCT_COLUMNS, *_PRICE_COLUMNS))


def _join_lines_to_products(shop: Shop, hot_keys: _SkewedKeys) -> DataFrame:
    """Left join order lines to products. ``product_id`` is null if it is not in the catalog."""
    items = shop.order_items
    catalog = shop.products.withColumn("known_id", col("product_id"))
    lines = salted_join(
        items, catalog, hot_keys.products, by=ORDER_ITEMS.key, how="left"
    )
    return lines.withColumn("product_id", col("known_id"))


def _build_unpriced_extract(
    shop: Shop, lines: DataFrame, hot_keys: _SkewedKeys, spread: bool = True
) -> DataFrame:
    """Build the extract without prices. ``spread`` repartitions a small result to use all cores."""
    joined = _join_customers(
        shop, shop.orders, lines, hot_keys, line_key=ORDER_ITEMS.key
    )
    return repartition_if_needed(joined, source=shop.order_items) if spread else joined


def _join_customers(
    shop: Shop,
    orders: DataFrame,
    lines: DataFrame,
    hot_keys: _SkewedKeys,
    line_key: Sequence[str],
) -> DataFrame:
    """Left join customers to orders, promotions and lines, keeping skewed partitions splittable."""
    customers = shop.customers
    orders_with_promotions = orders.join(shop.promotions, "promotion_id", "left")
    customer_orders = salted_join(
        orders_with_promotions, customers, hot_keys.customers, by=["order_id"]
    )
    if hot_keys.orders.matches is None:
        order_lines = customer_orders.join(lines, "order_id", "left")
    else:
        empty_orders = find_unmatched_parent_keys(
            shop.orders, shop.order_items, "order_id"
        )
        order_lines = salted_join(
            union_all([lines, empty_orders]),
            customer_orders,
            hot_keys.orders,
            by=line_key,
        )
    buyers = shop.orders.select("customer_id").distinct()
    combined = union_all(
        [order_lines, customers.join(buyers, "customer_id", "left_anti")]
    )
    return combined.withColumnRenamed("end_date", "promotion_end_date")


def _build_price_bundles(shop: Shop) -> tuple[DataFrame, DataFrame]:
    """Count each product's ``prices`` and distinct ``variants``, usually in one row per product.

    The extract has no product id, so two products with the same product and price attributes can
    produce duplicate rows. These shared prices stay as separate rows, with their values, for a later
    aggregation to merge. All other prices are bundled under their ``owner``. A null count means 1.
    The second DataFrame lists the ``offer`` for each bundled variant.
    """
    products = shop.products.select("product_id", *_PRODUCT_COLUMNS)
    offer = struct(*_PRODUCT_COLUMNS, *_PRICE_COLUMNS).alias("offer")
    offers = _get_prices(shop).join(products, "product_id").select("product_id", offer)
    offer_counts = materialize(
        offers.groupBy("offer").agg(
            when(F.min("product_id") == F.max("product_id"), F.min("product_id")).alias(
                "owner"
            ),
            count("*").alias("prices"),
        )
    )
    exclusive_offers = offer_counts.filter(col("owner").isNotNull())
    owner_counts = (
        exclusive_offers.groupBy("owner")
        .agg(count("*").alias("variants"), F.sum("prices").alias("prices"))
        .withColumn("product_id", col("owner"))
    )
    shared_offers = offers.join(offer_counts.filter(col("owner").isNull()), "offer")
    bundles = union_all(
        [
            owner_counts,
            shared_offers.select(
                "product_id", *(f"offer.{name}" for name in _PRICE_COLUMNS)
            ),
        ]
    )
    own_prices = exclusive_offers.select(col("owner").alias("product_id"), "offer")
    return materialize(products.join(bundles, "product_id", "left")), own_prices
