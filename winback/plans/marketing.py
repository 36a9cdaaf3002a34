"""Marketing jobs: segmentation, messaging, campaign targeting and ROI."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, date_sub, lit

from winback.defaults import AS_OF, CHURN_DAYS, SEED
from winback.functions.dates import date_range_ending_at, shift_months
from winback.functions.risk import risk_level
from winback.models import forecasts, uplift
from winback.models.lifetime_value import TreeHyperparameters, LifetimeValueModels
from winback.models.splits import get_test_rows, random_split, get_train_rows
from winback.operators import (
    accounts,
    campaigns,
    churn,
    engagement,
    purchases,
    scenarios,
    segments,
)
from winback.operators.orders import compute_order_totals
from winback.operators.recap import compute_campaign_roi
from winback.plans.value import train_value_models
from winback.reporting import report
from winback.sources import files
from winback.sources.scratch import materialize, resolve_output_path, make_scratch_path
from winback.sources.shop import Shop

HISTORY_FOLDER = "campaign_history"


def value_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each buyer to one of five segments by lifetime value and sustainability engagement."""
    return _segment_buyers(Shop.from_folder(spark, data_dir))


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the three marketing audiences by size, value, sustainability and retention risk."""
    buyers = purchases.compute_customer_values(
        Shop.from_folder(spark, data_dir).purchases
    )
    return segments.profile_audiences(materialize(buyers))


def segment_stability(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Count buyer transitions between marketing segments over the last quarter."""
    purchase_log = Shop.from_folder(spark, data_dir).purchases
    return segments.count_segment_transitions(
        purchase_log, since=shift_months(as_of, -3)
    )


def rfm_scores(spark: SparkSession, data_dir: str, *, as_of: date = AS_OF) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores of 1-5 for each customer with orders."""
    orders = Shop.from_folder(spark, data_dir).orders.filter(col("order_date") <= as_of)
    return segments.score_rfm(materialize(compute_order_totals(orders)), as_of)


def personalized_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each buyer's segment message, personalized with their latest known name."""
    name_col = purchases.latest_name().alias("customer_name")
    messages = campaigns.with_messages(
        _segment_buyers(Shop.from_folder(spark, data_dir), name_col)
    )
    return messages.select(
        "customer_id", "message_segment", "subject", "cta", "offer", "personalized"
    )


def campaign_targets(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return the buyers targeted by a retention campaign, with their expected uplift."""
    targets = _plan_campaign(Shop.from_folder(spark, data_dir), as_of).filter(
        "targeted"
    )
    return targets.select(
        "customer_id", "segment", "clv", "churn_probability", "expected_uplift"
    )


def campaign_mailing_list(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return the full message and contact channel for each contactable campaign target.

    Excludes unsubscribed customers and unknown, suspended, closed or banned accounts.
    """
    shop = Shop.from_folder(spark, data_dir)
    buyers = _plan_campaign(shop, as_of, purchases.latest_name().alias("customer_name"))
    recipients = campaigns.filter_contactable(
        buyers.filter("targeted"), shop.customers, shop.emails
    )
    return campaigns.with_messages(recipients).select(
        "customer_id",
        "preferred_contact_method",
        "segment",
        "subject",
        "content",
        "cta",
        "offer",
    )


def campaign_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Summarize a planned campaign's reach, expected uplift, and segment and risk distributions.

    The summary row is also appended to ``<output_dir>/campaign_history``.
    """
    campaign = _plan_campaign(Shop.from_folder(spark, data_dir), as_of)
    return record_campaign(
        campaign, resolve_output_path(spark, output_dir, HISTORY_FOLDER), as_of
    )


def record_campaign(campaign: DataFrame, history_path: str, as_of: date) -> DataFrame:
    """Append the campaign summary with audit columns to the history, and return the summary."""
    summary = materialize(campaigns.summarize_campaign(campaign))
    history_entry = summary.withColumns(
        {"as_of": lit(as_of), "recorded_at": current_timestamp()}
    )
    history_entry.write.mode("append").parquet(history_path)
    report({"campaign": summary})
    return summary


def run_campaign(
    purchase_log: DataFrame, model_dir: str, as_of: date = AS_OF, mode: str = "ensemble"
) -> DataFrame:
    """Score a purchase log with saved models, and assign each buyer a segment and a full message.

    The summary is appended to ``<model_dir>/campaign_history``. Raises ``ModelsMissingError`` if
    no models have been saved in ``model_dir``.
    """
    models = LifetimeValueModels.load(purchase_log.sparkSession, model_dir)
    extra_aggs = {
        "sustainability_engagement": purchases.mean_sustainability(),
        "customer_name": purchases.latest_name(),
    }
    aliased_aggs = (expr.alias(name) for name, expr in extra_aggs.items())
    scored = models.score(
        purchases.aggregate_customers(purchase_log, as_of, *aliased_aggs), mode
    )
    score_cols = ("clv_predicted", "churn_probability")
    buyers = materialize(scored.select("customer_id", *extra_aggs, *score_cols))
    buyers_with_risk = buyers.withColumn(
        "risk_level", risk_level(col("churn_probability"))
    )
    segmented = segments.assign_segments(buyers_with_risk, "clv_predicted")
    campaign = campaigns.with_targeting(
        campaigns.with_messages(segmented), "clv_predicted"
    )
    record_campaign(campaign, files.join(model_dir, HISTORY_FOLDER), as_of)
    return campaign


def clv_campaign_run(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    mode: str = "ensemble",
    as_of: date = AS_OF,
) -> DataFrame:
    """Score buyers with saved models, assign segments and messages, and flag campaign targets.

    ``model_dir`` holds the models saved by ``clv_model_training``. If omitted, models are first
    trained and saved to a scratch directory. ``mode`` is 'boosted', 'forest' or 'ensemble'.
    """
    purchase_log = Shop.from_folder(spark, data_dir).purchases
    if model_dir is None:
        model_dir = make_scratch_path(spark, "value_models")
        models, _ = train_value_models(purchase_log, as_of, TreeHyperparameters())
        models.save(model_dir)
    return run_campaign(purchase_log, model_dir, as_of, mode).select(
        "customer_id",
        "sustainability_engagement",
        "clv_predicted",
        "churn_probability",
        "risk_level",
        "segment",
        "subject",
        "targeted",
    )


def campaign_roi_scenarios(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    contact_cost: float = scenarios.ScenarioAssumptions.contact_cost,
    generic_uplift: float = scenarios.ScenarioAssumptions.generic_uplift,
    saved_share: float = scenarios.ScenarioAssumptions.saved_share,
) -> DataFrame:
    """Project a year's revenue, repeat purchases and ROI per segment, with and without messaging.

    Models trained on the year before ``as_of`` predict each buyer's retention probability and
    spend if retained. The scenarios are: no contact, the targeted campaign as planned, the same
    campaign assuming only email openers respond, and messaging all buyers under that conservative
    assumption.
    """
    shop = Shop.from_folder(spark, data_dir)
    training_data = materialize(
        forecasts.build_purchase_features(shop.purchases, shift_months(as_of, -12))
    )
    spend_model = forecasts.TwoPartSpendModel.train(training_data, "future_value")
    models = {
        "staying_chance": spend_model.buys,
        "revenue_if_staying": spend_model.amount,
        "purchases_if_staying": forecasts.ConditionalSpendModel.train(
            training_data, "future_purchases"
        ),
    }
    buyers = forecasts.build_purchase_features(shop.purchases, as_of)
    for prediction_col, model in models.items():
        buyers = model.predict(buyers, prediction_col)
    buyers = buyers.join(_plan_campaign(shop, as_of), "customer_id")
    assumptions = scenarios.ScenarioAssumptions(
        contact_cost, generic_uplift, saved_share
    )
    return scenarios.project_scenarios(buyers, shop.emails, assumptions)


def messaging_uplift_model(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, seed: int = SEED
) -> DataFrame:
    """Estimate each buyer's uplift in purchase probability and value from a retention message.

    The model is trained on every 30-day treatment window since the first email. It compares
    outcomes in the following 90 days between buyers who received a retention email in the window
    and similar buyers who did not. Logs predicted versus observed uplift on held-out customers.
    """
    shop = Shop.from_folder(spark, data_dir)
    treatment_days = uplift.MESSAGE_DAYS
    [start_date] = shop.emails.agg(date_sub(F.min("sent_date"), treatment_days)).first()
    past_cutoffs = date_range_ending_at(
        as_of - timedelta(days=treatment_days + CHURN_DAYS), start_date, treatment_days
    )
    snapshots = churn.build_snapshots(
        shop.customers, shop.orders, [*past_cutoffs, as_of], delay_days=treatment_days
    )
    snapshots = uplift.with_treatment(
        forecasts.with_order_features(snapshots), shop.emails, past_cutoffs
    )
    snapshots = materialize(random_split(snapshots, seed))
    labeled_snapshots = snapshots.filter(col("cutoff_date") < as_of)
    model = uplift.UpliftModel.train(get_train_rows(labeled_snapshots))
    report(
        {"uplift on test customers": model.validate(get_test_rows(labeled_snapshots))}
    )
    return model.score(snapshots.filter(col("cutoff_date") == as_of)).select(
        "customer_id",
        "customer_segment",
        "purchase_chance",
        "messaged_purchase_chance",
        "purchase_uplift",
        "expected_value",
        "messaged_expected_value",
        "value_uplift",
    )


def email_campaign_effectiveness(
    spark: SparkSession,
    data_dir: str,
    *,
    conversion_days: int = engagement.CONVERSION_DAYS,
) -> DataFrame:
    """Compute the funnel of sends, opens, clicks and conversions for each email campaign."""
    shop = Shop.from_folder(spark, data_dir)
    return engagement.compute_campaign_funnel(shop.emails, shop.orders, conversion_days)


def campaign_realized_roi(
    spark: SparkSession, data_dir: str, *, credit_days: int = engagement.CONVERSION_DAYS
) -> DataFrame:
    """Compute email campaign ROI from last-click revenue attribution and recorded costs."""
    shop = Shop.from_folder(spark, data_dir)
    return compute_campaign_roi(
        shop.emails, shop.campaign_costs, shop.orders, credit_days
    )


def _segment_buyers(shop: Shop, *extra_aggs: Column) -> DataFrame:
    return segments.assign_segments(
        materialize(purchases.compute_customer_values(shop.purchases, *extra_aggs))
    )


def _plan_campaign(shop: Shop, as_of: date, *extra_aggs: Column) -> DataFrame:
    """Return all buyers, flagging campaign targets by historical CLV and rule-based churn risk."""
    risk_scores = accounts.compute_hazard_scores(shop.customers, as_of).select(
        "customer_id", col("hazard_score").alias("churn_probability"), "risk_level"
    )
    buyers = _segment_buyers(shop, *extra_aggs)
    return campaigns.with_targeting(buyers.join(risk_scores, "customer_id", "left"))
