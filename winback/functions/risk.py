"""Business rules for churn labels and customer risk scores."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import when

from winback.defaults import AT_RISK_DAYS, CHURN_DAYS
from winback.functions.numbers import to_flag
from winback.functions.shapes import case_when, map_lookup

# Hazard score = segment churn rate * tenure factor * account status factor.
SEGMENT_CHURN_RATES = {
    "high_value": Decimal("0.05"),
    "mid_value": Decimal("0.15"),
    "low_value": Decimal("0.40"),
}
# Pairs of (inclusive upper bound on tenure in days, factor).
TENURE_FACTORS = ((59, Decimal("2.0")), (179, Decimal("0.5")), (1000, Decimal("1.0")))
LONG_TENURE_FACTOR = Decimal("1.3")
STATUS_FACTORS = {"inactive": 3, "suspended": 5, "closed": 10}
MAX_HAZARD = Decimal("0.95")

# Exclusive churn probability thresholds for high risk, medium risk and predicted churn.
HIGH_RISK = Decimal("0.7")
MEDIUM_RISK = Decimal("0.4")
CHURN_THRESHOLD = Decimal("0.5")


def churned(days_inactive: Column, churn_days: int = CHURN_DAYS) -> Column:
    """Return 1 after at least ``churn_days`` days without an order, else 0."""
    return to_flag(days_inactive >= churn_days)


def at_risk_flag(days_inactive: Column) -> Column:
    """Return 1 after more than ``AT_RISK_DAYS`` days without an order, else 0."""
    return to_flag(days_inactive > AT_RISK_DAYS)


def predicted_churn_flag(score: Column) -> Column:
    """Return 1 if the churn probability exceeds ``CHURN_THRESHOLD``, else 0."""
    return to_flag(score > CHURN_THRESHOLD)


def risk_level(score: Column) -> Column:
    """Classify a churn probability as 'High', 'Medium' or 'Low'; null if the score is null."""
    return case_when(
        [
            (score > HIGH_RISK, "High"),
            (score > MEDIUM_RISK, "Medium"),
            (score.isNotNull(), "Low"),
        ]
    )


def hazard_score(segment: Column, tenure_days: Column, status: Column) -> Column:
    """Return rule-based churn risk as an exact decimal, or null for an unknown segment or tenure.

    Risk is U-shaped in tenure: it is highest for new accounts and rises again for very old ones.
    """
    tenure_cases = [
        (tenure_days <= max_days, factor) for max_days, factor in TENURE_FACTORS
    ]
    score = (
        map_lookup(segment, SEGMENT_CHURN_RATES)
        * case_when([*tenure_cases, (tenure_days.isNotNull(), LONG_TENURE_FACTOR)])
        * map_lookup(status, STATUS_FACTORS, otherwise=1)
    )
    return when(score > MAX_HAZARD, MAX_HAZARD).otherwise(score).cast("decimal(4,3)")
