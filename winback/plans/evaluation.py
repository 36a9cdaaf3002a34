"""Jobs that evaluate the rule-based churn score and naive CLV forecast against actual outcomes.

The churn jobs cover buyers with a hazard score. A buyer is labeled as churned if their latest order
is at least 90 days old.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, coalesce, col, lit

from winback.defaults import AS_OF, VALUE_CUTOFF
from winback.functions.dates import shift_months
from winback.models import metrics
from winback.operators import churn
from winback.operators.purchases import total_spend_between
from winback.sources.scratch import materialize
from winback.sources.shop import Shop

SCORE_COLUMN = "hazard_score"


def churn_score_auc(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute the exact ROC AUC of the hazard score and of a low-spend baseline."""
    scores = {"hazard": col(SCORE_COLUMN), "low_spend": -col("total_spent")}
    return metrics.roc_auc(_load_scored_outcomes(spark, data_dir, as_of), scores)


def churn_classification_report(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute precision, recall, F1 and accuracy, predicting churn for scores above 0.5."""
    return metrics.classification_report(
        _load_scored_outcomes(spark, data_dir, as_of), SCORE_COLUMN
    )


def churn_recall_high_value(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Check whether the score reaches 70% recall in the top revenue quintile."""
    outcomes = materialize(_load_scored_outcomes(spark, data_dir, as_of))
    return metrics.recall_by_value(
        outcomes, SCORE_COLUMN, churn.is_high_value(outcomes, "total_spent")
    )


def churn_precision_at_k(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    sizes: Sequence[int] = metrics.TOP_K_VALUES,
) -> DataFrame:
    """Compute precision among the k highest-scoring customers for each k in ``sizes``."""
    return metrics.precision_at_k(
        _load_scored_outcomes(spark, data_dir, as_of), SCORE_COLUMN, sizes
    )


def churn_score_lift(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute cumulative gain and lift over random targeting by score decile."""
    return metrics.lift_table(
        materialize(_load_scored_outcomes(spark, data_dir, as_of)), SCORE_COLUMN
    )


def clv_forecast_errors(
    spark: SparkSession, data_dir: str, *, cutoff: date = VALUE_CUTOFF
) -> DataFrame:
    """Compute error metrics by segment for a naive forecast that repeats prior-year spend.

    This is the baseline that a CLV model has to beat.
    """
    shop = Shop.from_folder(spark, data_dir)
    prior_year = (shift_months(cutoff, -12) + timedelta(days=1), cutoff)
    forecast_year = (cutoff + timedelta(days=1), shift_months(cutoff, 12))
    purchase_date = col("purchase_date")
    buyers = (
        shop.purchases.filter(purchase_date.between(prior_year[0], forecast_year[1]))
        .groupBy("customer_id")
        .agg(
            bool_or(purchase_date <= cutoff).alias("has_forecast"),
            total_spend_between(*prior_year).alias("forecast"),
            total_spend_between(*forecast_year).alias("actual"),
        )
        .filter("has_forecast")
    )
    return (
        buyers.join(shop.customers, "customer_id", "left")
        .groupBy(coalesce("customer_segment", lit("unknown")).alias("customer_segment"))
        .agg(*metrics.forecast_errors("forecast", "actual"))
    )


def _load_scored_outcomes(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    shop = Shop.from_folder(spark, data_dir)
    return churn.build_scored_outcomes(shop.customers, shop.orders, as_of)
