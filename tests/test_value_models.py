"""Tests for the customer lifetime value (CLV) models, the CLV campaign and the uplift model."""

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    assert_matches_sql,
    brute_force_auc,
    days_ago,
    make_records,
    collect_sorted_rows,
    run_sql,
    write_shop_tables,
)
from winback.defaults import AS_OF
from winback.jobs import JOBS
from winback.models.lifetime_value import (
    FEATURES,
    TARGETS,
    TreeHyperparameters,
    LifetimeValueModels,
)
from winback.models.predictor import ModelsMissingError
from winback.models.uplift import UpliftModel
from winback.operators.campaigns import DEFAULT_TEMPLATE, TEMPLATES
from winback.operators.purchases import aggregate_customers
from winback.plans import marketing, value, value_sql
from winback.sources.shop import Shop

FORECAST_JOBS = (
    "churn_forecast_model",
    "revenue_at_risk",
    "clv_forecast_model",
    "clv_engagement_forecast",
    "messaging_uplift_model",
)
MODEL_JOBS = (
    *FORECAST_JOBS,
    "risk_value_segments",
    "campaign_roi_scenarios",
    "churn_stratified_split",
    "churn_baseline_training",
    "churn_quarterly_retraining",
    "churn_detection_lead_time",
    "clv_model_training",
    "clv_campaign_run",
)


@pytest.fixture(scope="module")
def model_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("models"))


@pytest.fixture(scope="module")
def training(spark, medium_shop, model_dir):
    """Train all three models at full size."""
    purchases_df = Shop.from_folder(spark, medium_shop).purchases
    return value.run_value_training(purchases_df, AS_OF, model_dir)


@pytest.fixture(scope="module")
def campaign(spark, medium_shop, model_dir, training):
    scored_df = marketing.clv_campaign_run(spark, medium_shop, model_dir=model_dir)
    return scored_df.toPandas().set_index("customer_id").sort_index()


def test_holdout_predictions_meet_accuracy_thresholds(training, medium_shop):
    result = training.predictions.toPandas()
    targets = run_sql(value_sql.FILLED_FEATURES, medium_shop).to_pandas()
    assert len(
        result.merge(targets, on=["customer_id", "actual_clv", "churned"])
    ) == len(targets)
    assert not result.isna().any().any()
    assert np.allclose(
        result.clv_predicted, (result.clv_boosted + result.clv_forest) / 2
    )

    holdout = result[result.split == "test"].astype({"actual_clv": float})
    spenders = holdout[holdout.actual_clv > 0]
    assert 0.17 <= len(holdout) / len(result) <= 0.23
    assert (spenders.clv_predicted / spenders.actual_clv - 1).abs().median() <= 0.15
    assert brute_force_auc(holdout.churned, holdout.churn_probability) >= 0.8
    forest_rmse = np.sqrt(((holdout.clv_forest - holdout.actual_clv) ** 2).mean())
    assert training.reports["test RMSE"].first().clv_forest == pytest.approx(
        forest_rmse
    )


def test_models_train_on_aggregated_journeys(spark, training, medium_shop):
    assert (
        training.journeys.count()
        == Shop.from_folder(spark, medium_shop).purchases.count()
    )
    assert not any(medium_shop in file for file in training.journeys.inputFiles())
    statement = (
        f"SELECT * EXCLUDE (actual_clv, churned) FROM ({value_sql.FILLED_FEATURES})"
    )
    assert_matches_sql(training.features, statement, medium_shop)


def test_feature_importances_are_ranked_and_sum_to_one(training):
    rankings = dict(
        list(training.models.ranked_importances().toPandas().groupby("model_name"))
    )
    assert set(rankings) == set(TARGETS)
    for ranking in rankings.values():
        assert set(ranking.feature) == set(FEATURES)
        assert ranking.importance.sum() == pytest.approx(1)
        assert ranking.importance.is_monotonic_decreasing
        assert list(ranking.importance_rank) == list(range(1, 13))
    assert rankings["churn_forest"].feature.iloc[0] == "recency_days"


def test_reloaded_models_produce_identical_scores(training, campaign):
    expected = training.predictions.toPandas().set_index("customer_id").sort_index()
    score_columns = ["clv_predicted", "churn_probability"]
    assert campaign[score_columns].equals(expected[score_columns])


def test_campaign_segments_and_targeting_match_scores(spark, campaign, model_dir):
    clv = campaign.clv_predicted
    eco_score = campaign.sustainability_engagement
    is_high = clv > clv.quantile(0.8)
    is_medium = clv > clv.quantile(0.4)
    segments = np.select(
        [
            is_high & (eco_score > 0.6),
            is_high,
            is_medium & (eco_score > 0.4),
            is_medium,
        ],
        ["eco_champions", "traditional_premium", "eco_adopters", "traditional_medium"],
        "low_value",
    )
    levels = pd.cut(
        campaign.churn_probability, [-1, 0.4, 0.7, 1], labels=["Low", "Medium", "High"]
    )
    targeted = (segments == "eco_champions") | (
        (segments == "eco_adopters") & (levels != "Low")
    )
    assert list(campaign.segment) == list(segments)
    assert list(campaign.risk_level) == list(levels)
    assert list(campaign.targeted) == list(targeted)
    for segment, subject in zip(campaign.segment, campaign.subject):
        assert subject.endswith(
            TEMPLATES.get(segment, TEMPLATES[DEFAULT_TEMPLATE]).subject
        )
    history_df = spark.read.parquet(f"{model_dir}/{marketing.HISTORY_FOLDER}")
    [history_row] = collect_sorted_rows(
        history_df, "total_customers", "targeted_customers"
    )
    assert history_row == (len(campaign), targeted.sum())


def test_scoring_imputes_nulls_with_training_medians(spark, training, awkward_shop):
    buyers_df = aggregate_customers(
        Shop.from_folder(spark, awkward_shop).purchases, AS_OF
    )
    scored_df = training.models.score(
        buyers_df.where("purchase_amount_std IS NULL"), mode="forest"
    )
    median = training.models.fill_values["purchase_amount_std"]
    assert set(collect_sorted_rows(scored_df, "purchase_amount_std")) == {(median,)}
    assert scored_df.where("clv_predicted <> clv_forest").isEmpty()
    with pytest.raises(ValueError, match="mode"):
        training.models.score(buyers_df, mode="guess")


def test_scoring_without_saved_models_raises(spark, awkward_shop, tmp_path):
    with pytest.raises(ModelsMissingError):
        marketing.clv_campaign_run(spark, awkward_shop, model_dir=str(tmp_path))


def test_edge_case_buyers_get_non_null_scores_and_messages(
    spark, awkward_shop, tmp_path
):
    purchases_df = Shop.from_folder(spark, awkward_shop).purchases
    for num_trees in (2, 3):
        value.train_value_models(purchases_df, AS_OF, TreeHyperparameters(num_trees))[
            0
        ].save(str(tmp_path))
    assert (
        LifetimeValueModels.load(spark, str(tmp_path))
        .predictors["clv_forest"]
        .model.getNumTrees
        == 3
    )
    assert len(list(tmp_path.glob("models_*"))) == 2
    messages = marketing.run_campaign(
        purchases_df, str(tmp_path), mode="boosted"
    ).toPandas()
    columns = [
        "clv_predicted",
        "churn_probability",
        "subject",
        "content",
        "cta",
        "offer",
        "targeted",
    ]
    assert len(messages) == purchases_df.select("customer_id").distinct().count()
    assert not messages[columns].isna().any().any()


def test_campaign_history_appends_each_run(spark, awkward_shop, tmp_path):
    for _ in range(2):
        summary_df = marketing.campaign_summary(
            spark, awkward_shop, output_dir=str(tmp_path)
        )
    history_df = spark.read.parquet(str(tmp_path / marketing.HISTORY_FOLDER))
    assert (
        collect_sorted_rows(history_df, *summary_df.columns)
        == collect_sorted_rows(summary_df) * 2
    )


def test_clv_forecast_ranks_holdout_buyers(spark, medium_shop):
    result = value.clv_forecast_model(spark, medium_shop).toPandas()
    future_values = run_sql(value_sql.FUTURE_VALUES, medium_shop)
    holdout = result[result.split == "test"].astype({"future_value": float})
    assert (
        len(result)
        == len(result.merge(future_values.to_pandas()))
        == future_values.num_rows
    )
    assert (
        np.isfinite(result.predicted_value).all()
        and (result.predicted_value >= 0).all()
    )
    assert 0.17 <= len(holdout) / len(result) <= 0.23
    assert holdout.predicted_value.rank().corr(holdout.future_value.rank()) >= 0.5


def test_uplift_model_recovers_effect_despite_confounding(spark):
    # Synthetic data: treatment adds 1 to the purchase log odds, but favors inactive customers.
    rng, size = np.random.default_rng(4), 20_000
    inactivity = rng.normal(size=size)
    treated = rng.random(size) < 1 / (1 + np.exp(-1.5 * inactivity))
    probs = [1 / (1 + np.exp(1.5 * inactivity - effect)) for effect in (0, 1)]
    purchased = rng.random(size) < np.where(treated, probs[1], probs[0])
    assert purchased[treated].mean() < purchased[~treated].mean()

    revenue = purchased * rng.lognormal(3, 0.5, size)
    examples_df = spark.createDataFrame(
        pd.DataFrame(
            {
                "signal_idle": inactivity,
                "treated": treated * 1,
                "later_revenue": revenue,
            }
        )
    )
    model = UpliftModel.train(examples_df)
    scored = model.score(examples_df).toPandas()
    true_uplift = (probs[1] - probs[0]).mean()
    assert scored.purchase_uplift.mean() == pytest.approx(true_uplift, abs=0.02)
    assert scored.value_uplift.mean() == pytest.approx(
        true_uplift * np.exp(3.125), rel=0.15
    )
    targeted_group = model.validate(examples_df).where("worth_messaging").first()
    # Observed uplift applies to the overlap population: customers who could be in either group.
    overlap_uplift = np.average(probs[1] - probs[0], weights=probs[0] * (1 - probs[0]))
    assert targeted_group.observed_uplift == pytest.approx(overlap_uplift, abs=0.03)
    assert targeted_group.predicted_uplift == pytest.approx(overlap_uplift, abs=0.03)


@pytest.mark.parametrize(("order_age", "planted"), [(45, 0.35), (110, 0.0)])
def test_uplift_counts_only_orders_placed_after_email(
    spark, tmp_path, order_age, planted
):
    # Synthetic data: 30% baseline purchase rate. Half are emailed; half of those order once more.
    customer_ids = range(1200)
    orders = [(f"first-{n}", n, days_ago(130)) for n in customer_ids]
    orders += [(f"usual-{n}", n, days_ago(20)) for n in customer_ids if n // 4 % 10 < 3]
    orders += [(f"extra-{n}", n, days_ago(order_age)) for n in customer_ids[::4]]
    emails = [(f"mail-{n}", n, days_ago(100), "retention") for n in customer_ids[::2]]
    data_dir = write_shop_tables(
        tmp_path,
        customers=[{"customer_id": customer_id} for customer_id in customer_ids],
        customer_orders=make_records("order_id customer_id order_date", *orders),
        email_campaigns=make_records(
            "campaign_record_id customer_id sent_date campaign_type", *emails
        ),
    )
    result = marketing.messaging_uplift_model(spark, data_dir).toPandas()
    assert result.purchase_uplift.mean() == pytest.approx(planted, abs=0.04)


def test_engagement_features_improve_clv_forecast(spark, medium_shop):
    forecast_df = value.clv_engagement_forecast(spark, medium_shop)
    inputs_df = forecast_df.drop("split", "predicted_value", "baseline_value")
    assert_matches_sql(inputs_df, value_sql.ENGAGEMENT_AT_CUTOFF, medium_shop)
    holdout = (
        forecast_df.where("split = 'test'").toPandas().astype({"future_value": float})
    )
    forecasts = holdout[["predicted_value", "baseline_value"]]
    rank_correlations = forecasts.rank().corrwith(holdout.future_value.rank())
    assert rank_correlations.baseline_value >= 0.5
    assert rank_correlations.predicted_value >= max(
        0.6, rank_correlations.baseline_value
    )


def test_risk_and_value_models_generalize_to_holdout(spark, medium_shop):
    result = value.risk_value_segments(spark, medium_shop).toPandas()
    outcomes = run_sql(value_sql.OUTCOMES_AFTER_CUTOFF, medium_shop).to_pandas()
    result = result.merge(
        outcomes, on=["customer_id", "historical_value"], validate="1:1"
    )
    holdout = result[result.holdout_value.notna()]
    clv = result.lifetime_value
    assert len(result) == len(outcomes) and holdout.had_bought.all()
    assert 0.17 <= len(holdout) / result.had_bought.sum() <= 0.23
    assert brute_force_auc(holdout.churned, holdout.holdout_probability) >= 0.8
    assert holdout.holdout_value.rank().corr(holdout.spent.rank()) >= 0.6
    assert 0.5 <= result.predicted_value.sum() / result.spent.sum() <= 1.25
    assert np.allclose(
        clv, result.historical_value.astype(float) + result.predicted_value
    )
    bands = pd.qcut(clv, [0, 0.4, 0.8, 1], labels=["low", "mid", "high"])
    levels = pd.cut(
        result.churn_probability, [-1, 0.4, 0.7, 1], labels=["Low", "Medium", "High"]
    )
    assert list(result.value_band) == list(bands) and list(result.risk_level) == list(
        levels
    )


def test_each_scenario_includes_all_buyers(spark, small_shop):
    result = marketing.campaign_roi_scenarios(spark, small_shop).toPandas()
    totals = result.groupby("scenario").sum()
    assert set(totals.customer_count) == {
        marketing.value_segments(spark, small_shop).count()
    }
    added_revenue = totals.added_revenue
    assert (
        0
        == added_revenue.no_contact
        < added_revenue.targeted_cautious
        < added_revenue.targeted
    )


@pytest.mark.parametrize("job", FORECAST_JOBS)
def test_forecasts_are_finite_on_edge_case_data(spark, awkward_shop, job):
    result = JOBS[job](spark, awkward_shop).toPandas()
    assert len(result) and result.customer_id.is_unique
    assert np.isfinite(result.select_dtypes("float")).all().all()


@pytest.mark.parametrize("job", MODEL_JOBS)
def test_empty_input_returns_no_rows(spark, empty_shop, job):
    assert JOBS[job](spark, empty_shop).isEmpty()


def test_models_without_splits_rank_features_by_name(spark, empty_shop):
    ranking_df = value.compute_feature_importance(spark, empty_shop).where(
        "model_name = 'clv_boosted'"
    )
    assert collect_sorted_rows(
        ranking_df, "importance_rank", "feature", "importance"
    ) == [
        (rank, feature, 0.0) for rank, feature in enumerate(sorted(FEATURES), start=1)
    ]
