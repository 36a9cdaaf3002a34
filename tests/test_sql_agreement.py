"""Every job that can be expressed in SQL matches its reference query."""

import re

import pytest

from tests.support import assert_matches_sql, get_physical_plan
from winback.jobs import JOBS
from winback.plans import (
    churn_sql,
    evaluation_sql,
    extract_sql,
    incremental_sql,
    intervals_sql,
    marketing_sql,
    merchandising_sql,
    quality_sql,
    retention_sql,
    value_sql,
    warehouse_sql,
)
from winback.runtime import map_concurrently
from winback.streaming import customers_sql, views_sql
from winback.streaming import quality_sql as order_quality_sql

REFERENCE_QUERIES = {
    "warehouse_load": warehouse_sql.STORED_ROW_COUNTS,
    "warehouse_sql_query": warehouse_sql.SEGMENT_REVENUE,
    "active_customers_summary": warehouse_sql.ACTIVE_CUSTOMERS,
    "tables_csv_export": warehouse_sql.EXPORTED_COLUMN_STATS,
    "returns_type_coercion": warehouse_sql.TYPED_RETURNS,
    "dataset_summary": warehouse_sql.SUMMARY_METRICS,
    "orders_validated_load": incremental_sql.VALIDATED_ORDERS,
    "warehouse_validated_load": warehouse_sql.VALIDATION_RESULTS,
    "views_batch_append": incremental_sql.DAILY_VIEWS,
    "customer_status_merge": incremental_sql.MERGED_STATUSES,
    "status_change_capture": incremental_sql.UNRECORDED_STATUSES,
    "price_history_upsert": incremental_sql.PRICE_HISTORY,
    "customer_order_totals_refresh": incremental_sql.ORDER_TOTALS,
    "data_quality_report": quality_sql.CHECK_RESULTS,
    "data_quality_score": quality_sql.QUALITY_SCORE,
    "distribution_report": quality_sql.DISTRIBUTIONS,
    "orphan_records": quality_sql.ORPHANED_KEYS,
    "duplicate_row_counts": quality_sql.DUPLICATE_COUNTS,
    "activity_before_registration": quality_sql.ACTIVITY_BEFORE_REGISTRATION,
    "order_value_reconciliation": quality_sql.RECONCILED_ORDERS,
    "views_outside_sessions": quality_sql.VIEWS_WITHOUT_SESSION,
    "emails_with_inactive_promotion": quality_sql.EMAILS_OUTSIDE_PROMOTION,
    "date_order_violations": quality_sql.DATES_OUT_OF_ORDER,
    "order_anomalies": quality_sql.ANOMALOUS_ORDERS,
    "products_never_viewed": quality_sql.UNVIEWED_PRODUCTS,
    "master_extract": extract_sql.EXTRACT,
    "master_extract_asof": extract_sql.EXTRACT_WITH_PRICE_IN_EFFECT,
    "master_csv_overview": extract_sql.EXTRACT_OVERVIEW,
    "master_missing_values": extract_sql.MISSING_VALUES,
    "master_clean": extract_sql.CLEAN_EXTRACT,
    "master_cleaning_audit": extract_sql.CLEANING_AUDIT,
    "churn_features": churn_sql.CUSTOMER_FEATURES,
    "churn_labels": churn_sql.CHURN_LABELS,
    "churn_model_matrix": churn_sql.STANDARDISED_FEATURES,
    "churn_hazard_score": churn_sql.HAZARD_SCORES,
    "churn_snapshot_at_cutoff": churn_sql.SNAPSHOT,
    "customer_engagement_features": churn_sql.ENGAGEMENT,
    "churn_score_auc": evaluation_sql.ROC_AUC,
    "churn_classification_report": evaluation_sql.CLASSIFICATION_REPORT,
    "churn_recall_high_value": evaluation_sql.RECALL_BY_VALUE,
    "churn_precision_at_k": evaluation_sql.PRECISION_AT_K,
    "churn_score_lift": evaluation_sql.LIFT_TABLE,
    "clv_forecast_errors": evaluation_sql.NAIVE_FORECAST_ERRORS,
    "purchase_journey_features": value_sql.JOURNEY_FEATURES,
    "purchase_rolling_30_days": value_sql.ROLLING_SPEND,
    "customer_aggregates": value_sql.CUSTOMER_AGGREGATES,
    "clv_model_features": value_sql.FILLED_FEATURES,
    "value_segments": marketing_sql.VALUE_SEGMENTS,
    "segment_profiles": marketing_sql.SEGMENT_PROFILES,
    "segment_stability": marketing_sql.SEGMENT_TRANSITIONS,
    "rfm_scores": marketing_sql.RFM_SCORES,
    "personalized_messages": marketing_sql.MESSAGES,
    "campaign_targets": marketing_sql.CAMPAIGN_TARGETS,
    "campaign_mailing_list": marketing_sql.MAILING_LIST,
    "campaign_summary": marketing_sql.CAMPAIGN_SUMMARY,
    "campaign_realized_roi": marketing_sql.CAMPAIGN_ROI,
    "email_campaign_effectiveness": marketing_sql.CAMPAIGN_FUNNEL,
    "purchase_interval_study": intervals_sql.MONTHLY_TRENDS,
    "frequency_trend_summary": intervals_sql.TREND_SUMMARY,
    "days_between_orders": intervals_sql.ORDER_GAPS,
    "gap_statistics": intervals_sql.GAP_STATISTICS,
    "gap_interval_bins": intervals_sql.GAPS_BY_INTERVAL,
    "gap_histogram": intervals_sql.GAP_HISTOGRAM,
    "interval_patterns": intervals_sql.FREQUENT_BUYERS,
    "short_interval_shares": intervals_sql.SHORT_GAP_SHARES,
    "frequency_breakdown": intervals_sql.BUYER_GROUPS,
    "long_gap_customers": intervals_sql.LONG_GAPS,
    "status_transitions": retention_sql.STATUS_INTERVALS,
    "segment_retention": retention_sql.RETENTION_BY_SEGMENT,
    "monthly_segment_churn": retention_sql.MONTHLY_CHURN,
    "monthly_business_recap": retention_sql.MONTHLY_SUMMARY,
    "cohort_retention": retention_sql.COHORT_ACTIVITY,
    "activity_before_churn": retention_sql.LAST_ORDERS_PROFILE,
    "viewed_then_bought": merchandising_sql.ORDER_ITEMS_WITH_PRIOR_VIEWS,
    "segment_candidate_products": merchandising_sql.CANDIDATE_PRODUCTS,
    "orders_active_promotions": merchandising_sql.ACTIVE_PROMOTIONS,
    "promotion_discount": merchandising_sql.EXPECTED_DISCOUNTS,
    "price_elasticity": merchandising_sql.ELASTICITY_BY_CATEGORY,
    "stream_views_ingest": views_sql.INGESTED_VIEWS,
    "stream_session_views": views_sql.VIEWS_WITH_SESSIONS,
    "stream_customer_recency": customers_sql.RECENCY_FLAGS,
    "stream_purchase_aggregates": customers_sql.PURCHASE_FEATURES,
    "stream_order_quality": order_quality_sql.ORDER_ERRORS_BY_BATCH_DATE,
}

# Physical operators that compare every pair of rows or serialize rows to Python workers.
UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|NestedLoopJoin|EvalPython|InPandas"
)

# Jobs that handle hot keys separately or assign row numbers across partitions.
SPLITTING_JOBS = (
    "activity_before_churn",
    "activity_before_registration",
    "churn_score_auc",
    "churn_score_lift",
    "date_order_violations",
    "days_between_orders",
    "email_campaign_effectiveness",
    "master_clean",
    "master_cleaning_audit",
    "master_extract",
    "master_extract_asof",
    "master_missing_values",
    "order_anomalies",
    "price_elasticity",
    "purchase_journey_features",
    "status_change_capture",
    "status_transitions",
    "viewed_then_bought",
    "views_outside_sessions",
)


@pytest.mark.parametrize("job", REFERENCE_QUERIES)
def test_job_matches_reference_query(spark, small_shop, awkward_shop, empty_shop, job):
    def run_and_verify(data_dir):
        result = JOBS[job](spark, data_dir)
        assert_matches_sql(result, REFERENCE_QUERIES[job], data_dir)
        return result

    for result in map_concurrently(
        spark, run_and_verify, [small_shop, awkward_shop, empty_shop]
    ):
        assert not UNSCALABLE_OPERATOR_PATTERN.search(get_physical_plan(result))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("job", SPLITTING_JOBS)
def test_hot_key_splitting_preserves_results(spark, awkward_shop, job):
    assert_matches_sql(
        JOBS[job](spark, awkward_shop), REFERENCE_QUERIES[job], awkward_shop
    )
