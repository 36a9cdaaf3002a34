"""Tests for churn model convergence, holdout accuracy and data leakage."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.support import (
    brute_force_auc,
    days_ago,
    create_df,
    make_records,
    collect_sorted_rows,
    run_sql,
    write_shop_tables,
)
from winback.defaults import AS_OF, CHURN_CUTOFF
from winback.models import forecasts, newton
from winback.models.churn_baseline import ChurnBaseline
from winback.models.metrics import roc_auc
from winback.models.predictor import load_predictors
from winback.models.preparation import Standardizer
from winback.models.splits import random_split, stratified_split
from winback.operators import churn, early_warning
from winback.operators.engagement import with_engagement
from winback.plans import churn_models, churn_models_sql, churn_sql
from winback.plans.churn import churn_stratified_split
from winback.plans.extract import export_extract
from winback.runtime import create_local_dataframe
from winback.sources import schemas
from winback.sources.csv_files import ExtractError
from winback.sources.shop import Shop


def fit_reference_logistic_regression(features, labels):
    """Return the intercept and coefficients that minimise log loss + 0.5 * ||coefficients||^2."""
    design = np.column_stack([np.ones(len(features)), features])
    penalty = np.diag([0.0] + [1.0] * features.shape[1])
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        probs = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T @ (design * (probs * (1 - probs))[:, None]) + penalty
        weights += np.linalg.solve(
            hessian, design.T @ (labels - probs) - penalty @ weights
        )
    return weights[0], weights[1:]


@pytest.fixture(scope="module")
def baseline(spark, small_shop):
    extract_path = export_extract(Shop.from_folder(spark, small_shop))
    return churn_models.run_churn_baseline(spark, extract_path)


@pytest.mark.parametrize("shop", ["medium_shop", "awkward_shop"])
def test_coefficients_converge_to_optimum(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    features_pdf = run_sql(churn_sql.STANDARDISED_FEATURES, data_dir).to_pandas()
    result_pdf = churn_models.churn_logistic_coefficients(spark, data_dir).toPandas()
    _, expected = fit_reference_logistic_regression(
        features_pdf[result_pdf.feature].to_numpy(), features_pdf.churned.to_numpy()
    )
    assert result_pdf.coefficient.to_numpy() == pytest.approx(expected, abs=1e-6)
    assert result_pdf.odds_ratio.to_numpy() == pytest.approx(
        np.exp(result_pdf.coefficient)
    )
    assert result_pdf.coefficient.abs().is_monotonic_decreasing
    assert list(result_pdf.importance_rank) == list(range(1, 15))
    assert list(result_pdf.top_five) == [True] * 5 + [False] * 9
    assert list(result_pdf.direction == "raises") == list(result_pdf.coefficient > 0)


def test_fit_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(newton, "MAX_PASSES", 1)
    train_df = create_local_dataframe(
        spark, [(-1.0, 0), (1.0, 1)], "idle double, churned int"
    )
    with pytest.raises(newton.ConvergenceError):
        newton.fit_logistic(train_df, ["idle"], "churned")


def test_baseline_matches_reference_fit_on_train_split_only(baseline):
    result_pdf = baseline.predictions.toPandas().set_index("customer_id")
    features_pdf = (
        baseline.features.toPandas().set_index("customer_id").loc[result_pdf.index]
    )
    for name in ("acquisition_channel", "account_status"):
        features_pdf[name] = np.unique(
            features_pdf[name].fillna("nan"), return_inverse=True
        )[1]
    features_pdf = features_pdf.astype(float)
    is_train = result_pdf.split == "train"
    features_pdf = features_pdf.fillna(features_pdf[is_train].median())
    stddev = features_pdf[is_train].std(ddof=0).replace(0, np.inf)
    features_pdf = (features_pdf - features_pdf[is_train].mean()) / stddev
    intercept, weights = fit_reference_logistic_regression(
        features_pdf[is_train].to_numpy(), result_pdf.churned[is_train].to_numpy()
    )
    expected = 1 / (1 + np.exp(-intercept - features_pdf.to_numpy() @ weights))
    assert result_pdf.churn_probability.to_numpy() == pytest.approx(expected, abs=1e-3)
    assert list(result_pdf.predicted) == list(
        (result_pdf.churn_probability > 0.5).astype(int)
    )


def test_baseline_reports_holdout_metrics(baseline):
    test_pdf = baseline.predictions.where("split = 'test'").toPandas()
    auc = brute_force_auc(test_pdf.churned, test_pdf.churn_probability)
    assert auc >= 0.8
    assert baseline.reports["test ROC AUC"].first().roc_auc == pytest.approx(auc)
    assert {
        title: report_df.count() for title, report_df in baseline.reports.items()
    } == {
        "missing values": 23,
        "rows removed": 6,
        "class balance": 2,
        "test ROC AUC": 1,
        "test classification": 4,
        "largest coefficients": 5,
    }


def test_baseline_scores_are_unchanged_after_save_and_load(spark, baseline, tmp_path):
    baseline.model.save(str(tmp_path))
    scored_df = ChurnBaseline.load(spark, str(tmp_path)).score(baseline.features)
    columns = ("customer_id", "churn_probability")
    assert collect_sorted_rows(scored_df, *columns) == collect_sorted_rows(
        baseline.predictions, *columns
    )


def test_baseline_trained_on_single_class_predicts_that_class(spark, tmp_path):
    orders = [
        {"order_id": f"{n}", "customer_id": n, "order_date": days_ago(n)}
        for n in range(9)
    ]
    customers = [{"customer_id": customer_id} for customer_id in range(9)]
    data_dir = write_shop_tables(tmp_path, customers=customers, customer_orders=orders)
    predictions_df = churn_models.churn_baseline_training(spark, data_dir)
    assert (
        collect_sorted_rows(predictions_df, "churned", "churn_probability", "predicted")
        == [(0, 0.0, 0)] * 9
    )
    assert churn_models.churn_logistic_coefficients(spark, data_dir).isEmpty()


def test_baseline_raises_on_missing_extract(spark, tmp_path):
    with pytest.raises(ExtractError):
        churn_models.churn_baseline_training(
            spark, "not read", extract_path=str(tmp_path / "gone")
        )


def test_standardizer_treats_unseen_categories_as_missing(spark):
    schema = "size double, same int, colour string"
    train_df = create_local_dataframe(
        spark, [(1.0, 7, "b"), (3.0, 7, None), (None, 7, "z")], schema
    )
    standardizer = Standardizer.fit(train_df, ["size", "same"], ["colour"])
    unseen_df = create_local_dataframe(spark, [(None, 99, "never seen")], schema)
    assert collect_sorted_rows(standardizer.codes, "code", "value") == [
        (0, "b"),
        (1, "nan"),
        (2, "z"),
    ]
    assert collect_sorted_rows(
        standardizer.transform(unseen_df), *standardizer.features
    ) == [(0.0, 0.0, 0.0)]


@pytest.mark.parametrize("sizes", [(1, 2), (7, 0), (4, 5003)])
def test_stratified_split_holds_out_20_percent_per_class(spark, sizes):
    customers_df = spark.range(sum(sizes)).toDF("customer_id")
    customers_df = customers_df.withColumn(
        "churned", (col("customer_id") >= sizes[0]).cast("int")
    )
    split_rows = collect_sorted_rows(stratified_split(customers_df, "churned"))
    for label, size in enumerate(sizes):
        assert (
            abs(sum(row[1:] == (label, "test") for row in split_rows) - size / 5) <= 1
        )
    assert (
        collect_sorted_rows(stratified_split(customers_df.repartition(3), "churned"))
        == split_rows
    )


def test_random_split_depends_on_seed_not_id_order(spark):
    customers_df = spark.range(10_000).toDF("customer_id")
    first_test_ids, second_test_ids = (
        {
            row.customer_id
            for row in random_split(customers_df, seed)
            .where("split = 'test'")
            .collect()
        }
        for seed in (42, 43)
    )
    assert len(first_test_ids) == pytest.approx(2000, rel=0.1)
    assert np.mean(list(first_test_ids)) == pytest.approx(5000, rel=0.05)
    assert len(first_test_ids & second_test_ids) == pytest.approx(400, rel=0.25)


def test_split_job_preserves_all_labels(spark, awkward_shop):
    labels_pdf = run_sql(churn_sql.CHURN_LABELS, awkward_shop).to_pandas()
    split_df = churn_stratified_split(spark, awkward_shop)
    expected = sorted(zip(labels_pdf.customer_id, labels_pdf.churned))
    assert collect_sorted_rows(split_df, "customer_id", "churned") == expected


@pytest.mark.usefixtures("as_if_large")
def test_roc_auc_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    labels = rng.integers(0, 2, 600)
    scores = rng.integers(0, 80, 600) + 15 * labels
    scored_df = create_local_dataframe(
        spark, list(zip(labels, scores)), "churned int, score bigint"
    )
    [actual] = roc_auc(scored_df, {"tied": col("score")}).collect()
    assert actual.roc_auc == pytest.approx(brute_force_auc(labels, scores))


def test_forecast_predicts_next_quarter_churn(spark, medium_shop):
    result_pdf = churn_models.churn_forecast_model(spark, medium_shop).toPandas()
    query = f"FROM ({churn_sql.SNAPSHOT}) JOIN customers USING (customer_id)"
    snapshot = run_sql(query, medium_shop)
    result_pdf = result_pdf.merge(
        snapshot.to_pandas(), on=["customer_id", "churned"], validate="1:1"
    )
    test_pdf = result_pdf[result_pdf.split == "test"]
    high_value_churners_pdf = test_pdf[
        (test_pdf.customer_segment == "high_value") & (test_pdf.churned == 1)
    ]
    assert len(result_pdf) == snapshot.num_rows
    assert 0.17 <= len(test_pdf) / len(result_pdf) <= 0.23
    assert brute_force_auc(test_pdf.churned, test_pdf.churn_probability) >= 0.8
    assert (high_value_churners_pdf.churn_probability > 0.5).mean() >= 0.7


def test_revenue_at_risk_backtest_on_next_quarter(spark, medium_shop):
    result_pdf = churn_models.revenue_at_risk(
        spark, medium_shop, as_of=CHURN_CUTOFF
    ).toPandas()
    actual_spend = run_sql(churn_models_sql.LAST_QUARTER_SPEND, medium_shop)
    result_pdf = result_pdf.merge(actual_spend.to_pandas(), how="left")
    retained_pdf = result_pdf[result_pdf.spent > 0]
    assert brute_force_auc(result_pdf.spent.isna(), result_pdf.churn_probability) >= 0.8
    assert (
        retained_pdf.revenue_if_retained.rank().corr(retained_pdf.spent.rank()) >= 0.5
    )
    assert np.allclose(
        result_pdf.revenue_at_risk,
        result_pdf.churn_probability * result_pdf.revenue_if_retained,
    )


def test_features_do_not_leak_data_after_cutoff(spark, awkward_shop):
    shop = Shop.from_folder(spark, awkward_shop)
    cutoffs = [CHURN_CUTOFF]

    def collect_features(until):
        def filter_by_date(df, time_col):
            return df.where(col(time_col).cast("date") <= until)

        emails_df = filter_by_date(shop.emails, "sent_date").withColumns(
            {
                name: when(col(name).cast("date") <= until, col(name))
                for name in ("opened_date", "clicked_date")
            }
        )
        engagement_df = with_engagement(
            churn.build_snapshots(
                shop.customers, filter_by_date(shop.orders, "order_date"), cutoffs
            ),
            filter_by_date(shop.sessions, "session_start"),
            filter_by_date(shop.views, "view_timestamp"),
            emails_df.where(
                "unsubscribed_date IS NULL OR unsubscribed_date >= sent_date"
            ),
            cutoffs,
        )
        features_df = forecasts.with_engagement_features(
            forecasts.with_order_features(engagement_df)
        )
        return collect_sorted_rows(
            features_df, "customer_id", *forecasts.get_feature_columns(features_df)
        )

    assert collect_features(until=CHURN_CUTOFF) == collect_features(
        until=AS_OF + timedelta(days=30)
    )


def test_batched_cutoffs_match_individual_cutoffs(spark, awkward_shop):
    shop = Shop.from_folder(spark, awkward_shop)
    cutoffs = [days_ago(366), days_ago(90)]

    def collect_snapshots(cutoff_dates):
        snapshots_df = churn.build_snapshots(shop.customers, shop.orders, cutoff_dates)
        return collect_sorted_rows(
            with_engagement(
                snapshots_df, shop.sessions, shop.views, shop.emails, cutoff_dates
            )
        )

    assert collect_snapshots(cutoffs) == collect_snapshots(
        cutoffs[:1]
    ) + collect_snapshots(cutoffs[1:])


def test_retraining_fits_accurate_model_per_quarter(spark, medium_shop, tmp_path):
    scored_df = churn_models.churn_quarterly_retraining(
        spark, medium_shop, output_dir=str(tmp_path)
    )
    scores_by_cutoff = dict(list(scored_df.toPandas().groupby("cutoff_date")))
    assert list(map(str, scores_by_cutoff)) == [
        "2023-11-04",
        "2024-02-02",
        "2024-05-02",
    ]
    for idx, quarter_pdf in enumerate(scores_by_cutoff.values()):
        assert (
            brute_force_auc(quarter_pdf.churned, quarter_pdf.fresh_probability) >= 0.8
        )
        assert quarter_pdf.fresh_probability.equals(quarter_pdf.first_probability) == (
            idx == 0
        )
    model_dirs = sorted((tmp_path / "quarterly_churn_models").iterdir())
    assert [model_dir.name for model_dir in model_dirs] == [
        "2023-08-06",
        "2023-11-04",
        "2024-02-02",
    ]
    assert load_predictors(spark, str(model_dirs[0]))[0]["churn"].coefficients()


def test_lead_time_is_measured_from_first_flag_to_churn_date(spark):
    # Order ages in days, by customer. 1 churns, 2 churns and reactivates, 3 reorders on day 90,
    # 4 churned before monitoring started, and 5 churns without ever being flagged.
    order_ages = {1: [200], 2: [200, 20], 3: [170, 80], 4: [300], 5: [100]}
    orders = [
        (f"{n}-{age}", n, days_ago(age))
        for n, ages in order_ages.items()
        for age in ages
    ]
    tables = (
        create_df(
            spark,
            schemas.CUSTOMERS,
            [{"customer_id": customer_id} for customer_id in order_ages],
        ),
        create_df(
            spark,
            schemas.ORDERS,
            make_records("order_id customer_id order_date", *orders),
        ),
    )
    snapshots_df = churn.build_snapshots(
        *tables, [days_ago(age) for age in range(210, 0, -30)]
    )
    is_flagged = (col("recency_days") >= 50) & (col("customer_id") != 5)
    scored_df = snapshots_df.withColumn("churn_probability", is_flagged.cast("double"))
    churn_events_df = early_warning.find_churn_events(*tables, AS_OF)
    lead_times_df = early_warning.compute_lead_times(
        churn_events_df, scored_df, days_ago(210)
    )
    assert collect_sorted_rows(
        lead_times_df.where("NOT scorable"), "customer_id", "detected"
    ) == [(4, None)]
    assert collect_sorted_rows(
        lead_times_df, "customer_id", "churn_date", "lead_days", "rule_lead_days"
    ) == [
        (1, days_ago(110), 40, 10),
        (2, days_ago(110), 40, 10),
        (4, days_ago(210), None, None),
        (5, days_ago(10), None, 20),
    ]


def test_model_detects_churn_earlier_than_recency_rule(spark, small_shop):
    lead_times_pdf = churn_models.churn_detection_lead_time(
        spark, small_shop
    ).toPandas()
    last_orders = run_sql(churn_models_sql.LAST_ORDERS_BEFORE_CHURN, small_shop)
    expected = sorted(tuple(row.values()) for row in last_orders.to_pylist())
    assert (
        sorted(zip(lead_times_pdf.customer_id, lead_times_pdf.last_order_date))
        == expected
    )
    assert lead_times_pdf.scorable.mean() > 0.8
    assert lead_times_pdf.detected[lead_times_pdf.scorable].mean() > 0.5
    assert lead_times_pdf.lead_days.mean() > lead_times_pdf.rule_lead_days.mean()
