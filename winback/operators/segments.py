"""Customer segmentation by lifetime value and sustainability engagement."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    desc,
    percentile_approx,
    when,
)

from winback.defaults import HIGH_VALUE_QUANTILE
from winback.functions.dates import days_between
from winback.functions.numbers import (
    MONEY_TYPE,
    fixed_point_mean,
    to_flag,
    safe_divide,
    sum_money,
    nan_to_null,
)
from winback.functions.risk import risk_level
from winback.functions.shapes import explode_records, case_when
from winback.operators.joins import union_all
from winback.operators.purchases import compute_customer_values
from winback.operators.quantiles import Value, exact_quantiles, exact_quantiles_of
from winback.sources.scratch import materialize

SEGMENTS = (
    "eco_champions",
    "eco_adopters",
    "traditional_premium",
    "traditional_medium",
    "low_value",
)

# Lifetime value quantiles above which a customer is medium-value and high-value, respectively.
VALUE_QUANTILES = (0.4, HIGH_VALUE_QUANTILE)
QUINTILES = (0.2, 0.4, 0.6, 0.8)

# Sustainability engagement scores that eco adopters and eco champions must exceed.
ECO_ADOPTER_THRESHOLD = 0.4
ECO_CHAMPION_THRESHOLD = 0.6

RETENTION_RISKS = {
    "eco_champions": "Low",
    "eco_adopters": "Medium",
    "traditional_premium": "Low",
}

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
APPROX_QUANTILE_ACCURACY = 10_000


def assign_segments(customers: DataFrame, value_col: str = "clv") -> DataFrame:
    """Add ``segment``, using the exact quantiles of ``value_col`` in ``customers`` as thresholds.

    ``customers`` is scanned several times, so materialize it first if it is expensive to compute.
    """
    thresholds = exact_quantiles(customers, value_col, VALUE_QUANTILES)
    return customers.withColumn(
        "segment", _segment_label(value_col, "sustainability_engagement", thresholds)
    )


def with_risk_and_value(customers: DataFrame) -> DataFrame:
    """Add ``risk_level`` and a ``value_band`` based on the input's ``lifetime_value`` quantiles."""
    medium, high = exact_quantiles(customers, "lifetime_value", VALUE_QUANTILES)
    clv = col("lifetime_value")
    band = case_when([(clv > high, "high"), (clv > medium, "mid")], otherwise="low")
    level = risk_level(col("churn_probability"))
    return customers.withColumns({"risk_level": level, "value_band": band})


def summarize_risk_and_value(customers: DataFrame) -> DataFrame:
    """Aggregate customers by risk level and value band, highest total lifetime value first."""
    summary = customers.groupBy("risk_level", "value_band").agg(
        count("*").alias("customer_count"),
        avg("churn_probability").alias("mean_churn_probability"),
        F.sum("lifetime_value").alias("lifetime_value"),
    )
    return summary.orderBy(desc("lifetime_value"))


def profile_audiences(customers: DataFrame, value_col: str = "clv") -> DataFrame:
    """Compute size, value range and mean engagement of the three audiences with tailored messages.

    Profiles cover only clear-cut cases, so their criteria differ from the segments': a high-value
    customer with moderate engagement belongs to no audience.
    """
    medium, high = exact_quantiles(customers, value_col, VALUE_QUANTILES)
    clv = col(value_col)
    engagement = col("sustainability_engagement")
    audience_filters = {
        "eco_champions": (clv > high) & (engagement > ECO_CHAMPION_THRESHOLD),
        "eco_adopters": clv.between(medium, high)
        & (engagement > ECO_ADOPTER_THRESHOLD),
        "traditional_premium": (clv > high) & (engagement <= ECO_ADOPTER_THRESHOLD),
    }
    return customers.agg(
        explode_records(
            {
                "segment_id": name,
                "customer_count": count_if(is_member),
                "clv_min": F.min(when(is_member, clv)),
                "clv_max": F.max(when(is_member, clv)),
                "sustainability_score": avg(when(is_member, engagement)),
                "retention_risk": RETENTION_RISKS[name],
            }
            for name, is_member in audience_filters.items()
        )
    )


def count_segment_transitions(purchases: DataFrame, since: date) -> DataFrame:
    """Count customers by their segment as of ``since`` (or 'new') and their current segment."""
    is_prior = col("purchase_date") <= since
    prior_clv = sum_money(when(is_prior, col("purchase_amount")))
    prior_score = when(is_prior, nan_to_null("sustainability_score"))
    customers = materialize(
        compute_customer_values(
            purchases,
            when(bool_or(is_prior), prior_clv).alias("earlier_clv"),
            fixed_point_mean(prior_score).alias("earlier_engagement"),
        )
    )
    clv_cols = {name: col(name) for name in ("earlier_clv", "clv")}
    thresholds = exact_quantiles_of(customers, clv_cols, VALUE_QUANTILES)
    prior_segment = _segment_label(
        "earlier_clv", "earlier_engagement", thresholds["earlier_clv"]
    )
    transitions = customers.groupBy(
        when(col("earlier_clv").isNull(), "new")
        .otherwise(prior_segment)
        .alias("from_segment"),
        _segment_label("clv", "sustainability_engagement", thresholds["clv"]).alias(
            "to_segment"
        ),
    ).agg(count("*").alias("customer_count"))
    from_segment_total = F.sum("customer_count").over(
        Window.partitionBy("from_segment")
    )
    return transitions.withColumn(
        "share", safe_divide("customer_count", from_segment_total)
    )


def score_rfm(order_totals: DataFrame, as_of: date) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores from ``compute_order_totals`` output.

    Each score ranges from 1 to 5: 1 plus the number of exact quintile thresholds exceeded, so tied
    customers get the same score. ``order_totals`` is scanned several times.
    """
    recency = days_between("last_order_date", as_of)
    metrics = {
        "recency_score": -recency,
        "frequency_score": col("order_count"),
        "monetary_score": col("total_spent"),
    }
    thresholds = exact_quantiles_of(order_totals, metrics, QUINTILES)
    score_cols = [
        (1 + sum(to_flag(metric > threshold) for threshold in thresholds[name])).alias(
            name
        )
        for name, metric in metrics.items()
    ]
    metric_cols = (recency.alias("recency_days"), "order_count", "total_spent")
    return order_totals.select("customer_id", *metric_cols, *score_cols)


def estimate_thresholds(
    measures: Mapping[str, DataFrame], percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate percentiles of named single-column amount DataFrames, one pass each."""

    def estimate_percentiles(name: str, amounts: DataFrame) -> DataFrame:
        [amount_col] = amounts.columns
        probabilities = [percentile / 100 for percentile in percentiles]
        summary = amounts.agg(
            count(amount_col).alias("value_count"),
            percentile_approx(
                amount_col, probabilities, APPROX_QUANTILE_ACCURACY
            ).alias("estimates"),
        )
        return summary.select(
            explode_records(
                {
                    "measure": name,
                    "percent_point": percentile,
                    "value_count": col("value_count"),
                    "estimate": col("estimates")[index].cast(MONEY_TYPE),
                }
                for index, percentile in enumerate(percentiles)
            )
        )

    return union_all(
        estimate_percentiles(name, amounts) for name, amounts in measures.items()
    )


def _segment_label(
    value_col: str, engagement_col: str, thresholds: Sequence[Value | None]
) -> Column:
    above_medium, above_high = (col(value_col) > threshold for threshold in thresholds)
    return case_when(
        [
            (
                above_high & (col(engagement_col) > ECO_CHAMPION_THRESHOLD),
                "eco_champions",
            ),
            (above_high, "traditional_premium"),
            (
                above_medium & (col(engagement_col) > ECO_ADOPTER_THRESHOLD),
                "eco_adopters",
            ),
            (above_medium, "traditional_medium"),
        ],
        otherwise="low_value",
    )
