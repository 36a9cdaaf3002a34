"""Customer lifetime value (CLV) jobs on the purchase log: features, models and forecasts."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from winback.defaults import AS_OF, SEED, VALUE_CUTOFF
from winback.functions.dates import shift_months
from winback.models import forecasts, lifetime_value, metrics
from winback.models.lifetime_value import (
    FEATURES,
    TreeHyperparameters,
    LifetimeValueModels,
)
from winback.models.preparation import fill_missing
from winback.models.splits import get_test_rows, random_split, get_train_rows
from winback.operators import engagement, profiling, purchases, segments
from winback.reporting import Reports, report
from winback.runtime import map_concurrently
from winback.sources.scratch import materialize, resolve_output_path, make_scratch_path
from winback.sources.shop import Shop
from winback.sources.versions import Versions

PREDICTION_COLUMNS = ("clv_boosted", "clv_forest", "clv_predicted")


@dataclass(frozen=True)
class ValueTrainingResult:
    """Outputs of the CLV training job.

    ``journeys`` holds per-purchase features. ``features`` is the model input: purchase intervals,
    counts and amounts aggregated to one row per buyer, with missing values imputed.
    """

    models: LifetimeValueModels
    journeys: DataFrame
    features: DataFrame
    predictions: DataFrame
    reports: Reports


def purchase_journey_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each purchase's interval, sequence number, rolling mean, trend, eco ratio, season."""
    return purchases.build_journey_features(Shop.from_folder(spark, data_dir).purchases)


def purchase_rolling_30_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer spend over a rolling window of 30 calendar days for each purchase."""
    return purchases.compute_rolling_spend(Shop.from_folder(spark, data_dir).purchases)


def customer_aggregates(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate purchases into per-customer spend, frequency, eco and recency metrics."""
    return purchases.aggregate_customers(
        Shop.from_folder(spark, data_dir).purchases, as_of
    )


def clv_model_features(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the training table for the CLV and churn models, imputing missing values with medians.

    The medians are saved to ``<output_dir>/value_fill_values`` for use on new data.
    """
    customers = _build_training_table(customer_aggregates(spark, data_dir, as_of=as_of))
    fill_values = lifetime_value.fit_fill_values(customers)
    version_log = Versions(
        spark, resolve_output_path(spark, output_dir, "value_fill_values")
    )
    version_log.publish(fill_values, version_log.latest())
    imputed_df = fill_missing(customers, fill_values)
    return imputed_df.select("customer_id", "actual_clv", "churned", *FEATURES)


def train_value_models(
    purchase_log: DataFrame, as_of: date, params: TreeHyperparameters
) -> tuple[LifetimeValueModels, DataFrame]:
    """Fit the three tree models on 80% of buyers; also return all buyers with split labels."""
    return _train_from_aggregates(
        purchases.aggregate_customers(purchase_log, as_of), params
    )


def run_value_training(
    purchase_log: DataFrame,
    as_of: date,
    model_dir: str,
    params: TreeHyperparameters | None = None,
) -> ValueTrainingResult:
    """Build and aggregate journey features, then train, evaluate and save the three tree models."""
    journeys = materialize(
        purchases.build_journey_features(purchase_log, *purchases.MEASURE_COLUMNS)
    )
    aggregates = purchases.aggregate_journeys(journeys, as_of)
    models, customers = _train_from_aggregates(
        aggregates, params or TreeHyperparameters()
    )
    models.save(model_dir)
    predictions = materialize(
        models.score(customers).select(
            "customer_id",
            "actual_clv",
            "churned",
            "split",
            *PREDICTION_COLUMNS,
            "churn_probability",
        )
    )
    test_df = get_test_rows(predictions)
    rmse_exprs = [
        metrics.rmse(name, "actual_clv").alias(name) for name in PREDICTION_COLUMNS
    ]
    reports = report(
        {
            "samples": profiling.value_counts(predictions, "split"),
            "test RMSE": test_df.agg(*rmse_exprs),
            "test ROC AUC": metrics.roc_auc(
                test_df, {"churn_forest": col("churn_probability")}
            ),
            "test classification": metrics.classification_report(
                test_df, "churn_probability"
            ),
            "features by importance": models.ranked_importances(),
        }
    )
    features = fill_missing(customers, models.fill_values).select(
        "customer_id", *FEATURES
    )
    return ValueTrainingResult(models, journeys, features, predictions, reports)


def clv_model_training(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    model_dir: str | None = None,
    trees: int = TreeHyperparameters.trees,
    seed: int = SEED,
) -> DataFrame:
    """Train two CLV models and a churn model, and return their predictions per buyer.

    The models are saved to ``model_dir`` for ``clv_campaign_run``. Evaluation metrics are logged.
    """
    purchase_log = Shop.from_folder(spark, data_dir).purchases
    model_dir = model_dir or make_scratch_path(spark, "value_models")
    return run_value_training(
        purchase_log, as_of, model_dir, TreeHyperparameters(trees, seed=seed)
    ).predictions


def compute_feature_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    trees: int = TreeHyperparameters.trees,
    seed: int = SEED,
) -> DataFrame:
    """Return ranked feature importances for the two CLV models and the churn random forest."""
    purchase_log = Shop.from_folder(spark, data_dir).purchases
    models, _ = train_value_models(
        purchase_log, as_of, TreeHyperparameters(trees, seed=seed)
    )
    return models.ranked_importances()


def clv_forecast_model(
    spark: SparkSession, data_dir: str, *, cutoff: date = VALUE_CUTOFF, seed: int = SEED
) -> DataFrame:
    """Predict each customer's spend in the year after ``cutoff`` from purchases up to that date.

    Error metrics on the test set are logged.
    """
    features = forecasts.build_purchase_features(
        Shop.from_folder(spark, data_dir).purchases, cutoff
    )
    customers = materialize(random_split(features, seed))
    model = forecasts.TwoPartSpendModel.train(get_train_rows(customers), "future_value")
    scored_df = model.predict(customers, "purchase_chance", "predicted_value")
    errors = get_test_rows(scored_df).agg(
        *metrics.forecast_errors("predicted_value", "future_value")
    )
    report({"test errors": errors})
    return scored_df.select("customer_id", "future_value", "split", "predicted_value")


def clv_engagement_forecast(
    spark: SparkSession, data_dir: str, *, cutoff: date = VALUE_CUTOFF, seed: int = SEED
) -> DataFrame:
    """Predict next year's spend from purchase, browsing, email engagement and segment features.

    ``baseline_value`` is the same forecast using purchase features only. Error metrics on the
    test set are logged for both models.
    """
    shop = Shop.from_folder(spark, data_dir)
    scored_df = materialize(random_split(_build_buyer_features(shop, cutoff), seed))
    train_df = get_train_rows(scored_df)
    baseline_columns = forecasts.build_purchase_features(shop.purchases, cutoff).columns
    train_sets = {
        "predicted_value": train_df,
        "baseline_value": train_df.select(baseline_columns),
    }
    train = partial(forecasts.TwoPartSpendModel.train, spent="future_value")
    for name, model in zip(
        train_sets, map_concurrently(spark, train, train_sets.values())
    ):
        scored_df = model.predict(scored_df, f"{name}_chance", name)
    test_df = get_test_rows(scored_df)
    errors = {
        name: test_df.agg(*metrics.forecast_errors(name, "future_value"))
        for name in train_sets
    }
    report(
        {f"test errors of {name}": metrics_df for name, metrics_df in errors.items()}
    )
    customer_columns = ("customer_id", "customer_segment", *engagement.LIFETIME_COUNTS)
    return scored_df.select(*customer_columns, "future_value", "split", *train_sets)


def risk_value_segments(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, seed: int = SEED
) -> DataFrame:
    """Segment buyers by predicted churn risk and lifetime value to prioritize retention efforts.

    The models are trained on 80% of the buyers in a snapshot taken one year before ``as_of``. The
    20% holdout also gets predictions from that snapshot, for backtesting against actual outcomes.
    Holdout metrics and the size and value of each segment are logged.
    """
    shop = Shop.from_folder(spark, data_dir)
    snapshots = [
        _build_buyer_features(shop, cutoff)
        for cutoff in (shift_months(as_of, -12), as_of)
    ]
    prior_year_df, current_df = map_concurrently(spark, materialize, snapshots)
    prior_year_df = random_split(prior_year_df, seed)
    model = forecasts.CustomerForecastModel.train(get_train_rows(prior_year_df))
    test_df = model.predict(
        get_test_rows(prior_year_df), "holdout_probability", "holdout_value"
    )

    # Customers whose purchases are all dated after ``as_of`` are scored as having no history.
    historical_values = purchases.compute_customer_values(
        shop.purchases
    ).withColumnRenamed("clv", "historical_value")
    buyers = historical_values.join(current_df, "customer_id", "left").fillna(
        0, forecasts.get_feature_columns(current_df)
    )
    scored_df = materialize(
        model.predict(buyers, "churn_probability", "predicted_value")
        .select(
            "customer_id", "historical_value", "churn_probability", "predicted_value"
        )
        .withColumn("lifetime_value", col("historical_value") + col("predicted_value"))
    )
    segmented_df = segments.with_risk_and_value(scored_df)
    rmse_expr = metrics.rmse("holdout_value", "future_value")
    report(
        {
            "risk by value": segments.summarize_risk_and_value(segmented_df),
            "held-out ROC AUC": metrics.roc_auc(
                test_df, {"churn": col("holdout_probability")}
            ),
            "held-out RMSE": test_df.agg(rmse_expr.alias("rmse")),
        }
    )
    holdout_predictions = test_df.select(
        "customer_id", "holdout_probability", "holdout_value"
    )
    return segmented_df.join(holdout_predictions, "customer_id", "left")


def estimate_value_thresholds(
    spark: SparkSession,
    data_dir: str,
    *,
    percent_points: Sequence[int] = (40, 50, 80, 99),
) -> DataFrame:
    """Estimate the quantiles used for outlier capping and value segmentation in a single pass."""
    shop = Shop.from_folder(spark, data_dir)
    measures = {
        "order_value": shop.orders.select("order_id", "order_value")
        .distinct()
        .drop("order_id"),
        "customer_value": purchases.compute_customer_values(shop.purchases).select(
            "clv"
        ),
    }
    return segments.estimate_thresholds(measures, percent_points)


def _build_training_table(aggregates: DataFrame) -> DataFrame:
    return lifetime_value.with_targets(materialize(aggregates))


def _train_from_aggregates(
    aggregates: DataFrame, params: TreeHyperparameters
) -> tuple[LifetimeValueModels, DataFrame]:
    customers = random_split(_build_training_table(aggregates), params.seed)
    fill_values = lifetime_value.fit_fill_values(customers)
    return (
        LifetimeValueModels.train(get_train_rows(customers), fill_values, params),
        customers,
    )


def _build_buyer_features(shop: Shop, cutoff: date) -> DataFrame:
    """Extend ``build_purchase_features`` with segment and engagement features as of ``cutoff``."""
    channels = shop.sessions, shop.views, shop.emails
    buyers = (
        forecasts.build_purchase_features(shop.purchases, cutoff)
        .join(
            shop.customers.select("customer_id", "customer_segment"),
            "customer_id",
            "left",
        )
        .withColumn("cutoff_date", lit(cutoff))
    )
    counts_df = engagement.with_lifetime_counts(buyers, *channels, cutoff)
    engagement_df = engagement.with_engagement(counts_df, *channels, [cutoff])
    return forecasts.with_engagement_features(
        engagement_df, *engagement.LIFETIME_COUNTS
    )
