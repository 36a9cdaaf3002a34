"""Merchandising jobs: products, pricing and promotions."""

from pyspark.sql import DataFrame, SparkSession

from winback.operators import catalog, prices, promotions
from winback.sources.shop import Shop


def viewed_then_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order items whose product the customer viewed on or before the order date."""
    shop = Shop.from_folder(spark, data_dir)
    return catalog.find_lines_with_prior_view(shop.orders, shop.order_items, shop.views)


def segment_candidate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate products for each customer segment, matched by price tier."""
    shop = Shop.from_folder(spark, data_dir)
    return catalog.get_candidate_products(shop.customers, shop.products)


def orders_active_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to all promotions active on its order date, and flag the one applied."""
    shop = Shop.from_folder(spark, data_dir)
    return promotions.join_active_promotions(shop.orders, shop.promotions)


def promotion_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each order's expected promotion discount with the recorded discount."""
    shop = Shop.from_folder(spark, data_dir)
    return promotions.compute_expected_discounts(shop.orders, shop.promotions)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price elasticity of demand by category, using prices as of each order date."""
    shop = Shop.from_folder(spark, data_dir)
    return prices.compute_elasticity_by_category(
        shop.orders, shop.order_items, shop.products, shop.pricing
    )
