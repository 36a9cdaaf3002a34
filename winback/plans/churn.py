"""Jobs that build the features, labels and training tables for churn models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from winback.defaults import AS_OF, CHURN_CUTOFF, CHURN_DAYS, SEED
from winback.models.churn_baseline import fit_standardizer
from winback.models.splits import stratified_split
from winback.operators import accounts, churn
from winback.operators.cleaning import clean_extract
from winback.operators.engagement import with_engagement
from winback.operators.extract import build_counted_extract
from winback.sources.scratch import resolve_output_path
from winback.sources.shop import Shop


def churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency, spend and risk flags for each customer in the cleaned extract."""
    extract = build_counted_extract(Shop.from_folder(spark, data_dir))
    return churn.extract_features(
        clean_extract(extract, keep=churn.FEATURE_INPUTS).rows
    )


def churn_labels(
    spark: SparkSession, data_dir: str, *, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Label customers as churned after ``churn_days`` without an order, and add the churn rate."""
    extract = build_counted_extract(Shop.from_folder(spark, data_dir))
    return churn.extract_labels(
        clean_extract(extract, keep=churn.LABEL_INPUTS).rows, churn_days
    )


def churn_model_matrix(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build a standardized numeric feature matrix with the churn label.

    Category encodings, medians, means and standard deviations are saved to
    ``<output_dir>/churn_scaling``. Load them with ``Standardizer.load`` to transform new data.
    """
    customers = churn.with_churn_label(churn_features(spark, data_dir))
    standardizer = fit_standardizer(customers)
    standardizer.save(resolve_output_path(spark, output_dir, "churn_scaling"))
    return standardizer.transform(customers).select(
        "customer_id", "churned", *standardizer.features
    )


def churn_stratified_split(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Split the labelled customers 80/20 into training and test sets, stratified by churn label."""
    labels = churn_labels(spark, data_dir).select("customer_id", "churned")
    return stratified_split(labels, "churned", seed)


def churn_hazard_score(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute each customer's rule-based churn risk from segment, tenure and account status."""
    return accounts.compute_hazard_scores(
        Shop.from_folder(spark, data_dir).customers, as_of
    )


def churn_snapshot_at_cutoff(
    spark: SparkSession, data_dir: str, *, cutoff: date = CHURN_CUTOFF
) -> DataFrame:
    """Build a leakage-free training table: order features up to a cutoff, churn labels after it."""
    shop = Shop.from_folder(spark, data_dir)
    snapshot = churn.build_snapshots(shop.customers, shop.orders, [cutoff])
    return snapshot.select("customer_id", *churn.SNAPSHOT_FEATURES, "churned")


def customer_engagement_features(
    spark: SparkSession, data_dir: str, *, cutoff: date = CHURN_CUTOFF
) -> DataFrame:
    """Compute per-customer visit, view and email features up to a cutoff as early churn signals."""
    shop = Shop.from_folder(spark, data_dir)
    customers = churn.expand_by_cutoff(shop.customers.select("customer_id"), [cutoff])
    features = with_engagement(
        customers, shop.sessions, shop.views, shop.emails, [cutoff]
    )
    return features.drop("cutoff_date")
