"""Jobs that train and evaluate churn models."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from winback.defaults import AS_OF, CHURN_CUTOFF, CHURN_DAYS, SEED
from winback.functions.dates import date_range_ending_at
from winback.functions.risk import risk_level
from winback.models import forecasts, metrics
from winback.models.churn_baseline import ChurnBaseline
from winback.models.predictor import Predictor, save_predictors
from winback.models.splits import (
    get_test_rows,
    random_split,
    stratified_split,
    get_train_rows,
)
from winback.operators import churn, early_warning, engagement, profiling
from winback.operators.cleaning import clean_extract
from winback.operators.extract import deduplicate_with_counts
from winback.operators.joins import union_all
from winback.plans.churn import churn_features
from winback.plans.extract import export_extract
from winback.reporting import Reports, report
from winback.runtime import map_concurrently
from winback.sources import files
from winback.sources.csv_files import read_extract_csv
from winback.sources.scratch import materialize, resolve_output_path
from winback.sources.shop import Shop

PROBABILITY_COLUMN = "churn_probability"


@dataclass(frozen=True)
class BaselineResult:
    """Outputs of the baseline pipeline. The model includes its scaling and feature names."""

    model: ChurnBaseline
    features: DataFrame
    predictions: DataFrame
    reports: Reports


def run_churn_baseline(
    spark: SparkSession, extract_path: str, seed: int = SEED
) -> BaselineResult:
    """Validate and clean a CSV extract, build features and labels, then train and evaluate a model.

    Raises ``ExtractError`` if the extract is missing or unreadable.
    """
    cleaning = clean_extract(
        deduplicate_with_counts(read_extract_csv(spark, extract_path))
    )
    features = churn.extract_features(cleaning.rows)
    customers = stratified_split(churn.with_churn_label(features), "churned", seed)
    model = ChurnBaseline.train(customers, get_train_rows(customers))
    predictions = materialize(
        model.score(customers).select(
            "customer_id", "churned", "split", PROBABILITY_COLUMN, "predicted"
        )
    )
    test_df = get_test_rows(predictions)
    raw_df = cleaning.graded.drop("variants", "removed_by")
    reports = report(
        {
            "missing values": profiling.count_missing_values(raw_df, weight="copies"),
            "rows removed": cleaning.audit(),
            "class balance": profiling.value_counts(predictions, "churned"),
            "test ROC AUC": metrics.roc_auc(
                test_df, {"baseline": col(PROBABILITY_COLUMN)}
            ),
            "test classification": metrics.classification_report(
                test_df, PROBABILITY_COLUMN
            ),
            "largest coefficients": model.ranked_coefficients().filter("top_five"),
        }
    )
    return BaselineResult(model, features, predictions, reports)


def churn_baseline_training(
    spark: SparkSession,
    data_dir: str,
    *,
    extract_path: str | None = None,
    output_dir: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Run the baseline churn pipeline and return each customer's label, split and prediction.

    Reads the CSV extract at ``extract_path``, or exports one from the source tables if omitted.
    Saves the model to ``<output_dir>/churn_baseline`` and logs the reports for each stage.
    """
    extract_path = extract_path or export_extract(
        Shop.from_folder(spark, data_dir), output_dir
    )
    result = run_churn_baseline(spark, extract_path, seed)
    if output_dir:
        result.model.save(files.join(output_dir, "churn_baseline"))
    return result.predictions


def churn_logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the baseline model on all customers and rank the features that raise or lower risk."""
    customers = churn.with_churn_label(churn_features(spark, data_dir))
    return ChurnBaseline.train(customers, training=customers).ranked_coefficients()


def churn_forecast_model(
    spark: SparkSession, data_dir: str, *, cutoff: date = CHURN_CUTOFF, seed: int = SEED
) -> DataFrame:
    """Predict who will not order in the 90 days after ``cutoff``, using point-in-time features.

    Features cover orders, browsing, email engagement and customer segment. Account status is
    excluded because the tables only hold its current value. Logs metrics for the test set.
    """
    shop = Shop.from_folder(spark, data_dir)
    customers = materialize(
        random_split(_build_feature_snapshots(shop, [cutoff]), seed)
    )
    predictions = forecasts.fit_churn(get_train_rows(customers)).predict(
        customers, PROBABILITY_COLUMN
    )
    test_df = get_test_rows(predictions)
    is_high_value = col("customer_segment") == "high_value"
    report(
        {
            "test ROC AUC": metrics.roc_auc(
                test_df, {"forecast": col(PROBABILITY_COLUMN)}
            ),
            "test recall": metrics.recall_by_value(
                test_df, PROBABILITY_COLUMN, is_high_value
            ),
            "test precision among the top scores": metrics.precision_at_k(
                test_df, PROBABILITY_COLUMN
            ),
        }
    )
    risk_level_col = risk_level(col(PROBABILITY_COLUMN)).alias("risk_level")
    return predictions.select(
        "customer_id", "churned", "split", PROBABILITY_COLUMN, risk_level_col
    )


def revenue_at_risk(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Estimate each buyer's churn probability and revenue at risk over the next 90 days.

    The models are trained on the latest complete 90-day label window and score the snapshot at
    ``as_of``. Sort the result by ``revenue_at_risk`` to prioritize customers for retention.
    """
    train_cutoff = as_of - timedelta(days=CHURN_DAYS)
    cutoff_col = col("cutoff_date")
    shop = Shop.from_folder(spark, data_dir)
    snapshots = materialize(_build_feature_snapshots(shop, [train_cutoff, as_of]))
    train_df = snapshots.filter(cutoff_col == train_cutoff)
    current_df = snapshots.filter(cutoff_col == as_of)
    predictions = forecasts.fit_churn(train_df).predict(current_df, PROBABILITY_COLUMN)
    spend_model = forecasts.ConditionalSpendModel.train(train_df, "later_revenue")
    return spend_model.predict(predictions, "revenue_if_retained").select(
        "customer_id",
        "customer_segment",
        PROBABILITY_COLUMN,
        risk_level(col(PROBABILITY_COLUMN)).alias("risk_level"),
        "revenue_if_retained",
        (col(PROBABILITY_COLUMN) * col("revenue_if_retained")).alias("revenue_at_risk"),
    )


def churn_quarterly_retraining(
    spark: SparkSession,
    data_dir: str,
    *,
    last_cutoff: date = CHURN_CUTOFF,
    quarters: int = 3,
    output_dir: str | None = None,
) -> DataFrame:
    """Retrain the churn model each quarter and score with both the retrained and initial models.

    A widening gap between the two indicates drift. Cutoffs are one label window apart to prevent
    leakage: no model is trained on orders placed after the cutoff it scores. Each model is saved to
    ``<output_dir>/quarterly_churn_models/<cutoff>``, alongside those from earlier runs.
    """
    if quarters < 1:
        raise ValueError("At least one quarter has to be scored")
    shop = Shop.from_folder(spark, data_dir)
    cutoffs = [
        last_cutoff - timedelta(days=CHURN_DAYS * offset)
        for offset in range(quarters, -1, -1)
    ]
    snapshots = churn.build_snapshots(shop.customers, shop.orders, cutoffs)
    snapshots = materialize(forecasts.with_order_features(snapshots))
    snapshots_by_cutoff = {
        cutoff: snapshots.filter(col("cutoff_date") == cutoff) for cutoff in cutoffs
    }
    model_dir = resolve_output_path(spark, output_dir, "quarterly_churn_models")

    def train_and_save(cutoff: date) -> Predictor:
        model = forecasts.fit_churn(snapshots_by_cutoff[cutoff])
        save_predictors(
            spark, files.join(model_dir, cutoff.isoformat()), {"churn": model}
        )
        return model

    models = dict(zip(cutoffs, map_concurrently(spark, train_and_save, cutoffs[:-1])))
    retrained_predictions = union_all(
        models[train_cutoff].predict(snapshots_by_cutoff[cutoff], "fresh_probability")
        for train_cutoff, cutoff in pairwise(cutoffs)
    )
    predictions = models[cutoffs[0]].predict(retrained_predictions, "first_probability")
    scores = {
        f"{cutoff} {model_name}": when(
            col("cutoff_date") == cutoff, col(f"{model_name}_probability")
        )
        for cutoff in cutoffs[1:]
        for model_name in ("fresh", "first")
    }
    report(
        {
            "ROC AUC by cutoff": metrics.roc_auc(predictions, scores).orderBy(
                "score_name"
            )
        }
    )
    return predictions.select(
        "cutoff_date",
        "customer_id",
        "churned",
        "fresh_probability",
        "first_probability",
    )


def churn_detection_lead_time(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    interval_days: int = 30,
    retrain_days: int = 180,
) -> DataFrame:
    """Measure the lead time in days from the forecast model's first warning to each churn event.

    Runs a walk-forward backtest over the full history. Customers are scored every
    ``interval_days``, and the model is retrained every ``retrain_days`` on the latest labels
    available at that time. Returns one row per churn event; events that predate the first model
    are not ``scorable``. Logs lead times by segment and a classification report for the warnings.
    """
    if not 0 < interval_days <= CHURN_DAYS:
        raise ValueError(
            f"Scoring less often than every {CHURN_DAYS} days would overlook churns"
        )
    shop = Shop.from_folder(spark, data_dir)
    cutoff_col = col("cutoff_date")
    cutoffs = date_range_ending_at(
        as_of, shop.orders.agg(F.min("order_date")).first()[0], interval_days
    )
    snapshots = materialize(_build_feature_snapshots(shop, cutoffs))

    # Each model is trained on one snapshot and starts scoring once that label window has closed.
    label_steps = math.ceil(CHURN_DAYS / interval_days)
    retrain_schedule = list(zip(cutoffs, cutoffs[label_steps:]))[
        :: max(retrain_days // interval_days, 1)
    ]
    train_dfs = [
        snapshots.filter(cutoff_col == train_cutoff)
        for train_cutoff, _ in retrain_schedule
    ]
    window_starts = [*(start for _, start in retrain_schedule), date.max]
    model_windows = zip(
        map_concurrently(spark, forecasts.fit_churn, train_dfs), pairwise(window_starts)
    )
    unscored_df = snapshots.filter(cutoff_col < window_starts[0])
    scores = unscored_df.withColumn(PROBABILITY_COLUMN, lit(None).cast("double"))
    for model, (start, end) in model_windows:
        window_df = snapshots.filter((cutoff_col >= start) & (cutoff_col < end))
        scores = scores.unionByName(model.predict(window_df, PROBABILITY_COLUMN))
    score_columns = (
        "cutoff_date",
        "customer_id",
        "recency_days",
        "churned",
        PROBABILITY_COLUMN,
    )
    scores = materialize(scores.select(*score_columns))

    churn_events = early_warning.find_churn_events(shop.customers, shop.orders, as_of)
    lead_times = materialize(
        early_warning.compute_lead_times(churn_events, scores, window_starts[0])
    )
    labeled_scores = scores.filter(
        cutoff_col.between(window_starts[0], as_of - timedelta(days=CHURN_DAYS))
    )
    report(
        {
            "lead times by segment": early_warning.summarize_lead_times(lead_times),
            "warnings against outcomes": metrics.classification_report(
                labeled_scores, PROBABILITY_COLUMN
            ),
        }
    )
    return lead_times


def _build_feature_snapshots(shop: Shop, cutoffs: Sequence[date]) -> DataFrame:
    """Build customer snapshots at ``cutoffs`` with all features used by the forecast model."""
    snapshots = churn.build_snapshots(shop.customers, shop.orders, cutoffs)
    enriched_df = engagement.with_engagement(
        snapshots, shop.sessions, shop.views, shop.emails, cutoffs
    )
    return forecasts.with_engagement_features(
        forecasts.with_order_features(enriched_df)
    )
