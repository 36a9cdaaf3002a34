"""Models that forecast customer churn and spend after a cutoff date.

They are linear in log-transformed counts and amounts, so they train in a few passes, give
calibrated probabilities, and prevent a single outlier account from dominating the fit.
"""

from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count_if,
    exp,
    least,
    lit,
    log,
    when,
)

from winback.defaults import CHURN_DAYS
from winback.functions.dates import days_between, shift_months
from winback.functions.numbers import to_flag, clamped_log1p, safe_divide, sum_money
from winback.functions.risk import SEGMENT_CHURN_RATES
from winback.models.predictor import Predictor, fit, logistic, ridge
from winback.operators.churn import SNAPSHOT_FEATURES
from winback.operators.engagement import ENGAGEMENT_COUNTS
from winback.operators.purchases import total_spend_between
from winback.runtime import map_concurrently

# Recency imputed for customers who have never visited.
NO_VISIT_RECENCY_DAYS = 1000

# Lookback windows, in days ending at the cutoff, for purchase counts and spend totals.
LOOKBACK_WINDOWS_DAYS = (90, 365)

# Cap on predicted log spend, which keeps forecasts finite for extreme inputs.
MAX_LOG_SPEND = 35.0

_FEATURE_PREFIX = "signal_"


def get_feature_columns(rows: DataFrame) -> list[str]:
    """Return the names of the feature columns that this module has added to ``rows``."""
    return [name for name in rows.columns if name.startswith(_FEATURE_PREFIX)]


def with_order_features(snapshots: DataFrame) -> DataFrame:
    """Add features derived from the output of ``operators.churn.build_snapshots``."""
    log_features = {name: clamped_log1p(name) for name in SNAPSHOT_FEATURES}
    return _with_features(
        snapshots, idle_periods=col("recency_days") / CHURN_DAYS, **log_features
    )


def with_engagement_features(customers: DataFrame, *count_cols: str) -> DataFrame:
    """Add features from ``engagement.with_engagement``, extra ``count_cols`` and the segment."""
    segment = col("customer_segment")
    return _with_features(
        customers,
        away=clamped_log1p(
            coalesce("days_since_last_session", lit(NO_VISIT_RECENCY_DAYS))
        ),
        unsubscribed=to_flag(col("unsubscribed")),
        **{name: clamped_log1p(name) for name in (*ENGAGEMENT_COUNTS, *count_cols)},
        **{name: to_flag(segment == name) for name in SEGMENT_CHURN_RATES},
    )


def build_purchase_features(purchases: DataFrame, cutoff: date) -> DataFrame:
    """Build features as of ``cutoff``, plus labels, for each customer who had purchased by then.

    The labels are ``future_value`` and ``future_purchases`` over the following year, and
    ``churned``, which flags customers with no purchase in the next ``CHURN_DAYS`` days.
    """
    label_window = cutoff + timedelta(days=1), shift_months(cutoff, 12)
    age_days = days_between("purchase_date", cutoff)
    amount = col("purchase_amount")
    is_historical = age_days >= 0
    aggregates = {
        "recency": F.min(when(is_historical, age_days)),
        "lifetime": F.max(age_days),
        "mean_amount": avg(when(is_historical, amount)),
    }
    windows = {"ever": is_historical} | {
        f"{days}d": age_days.between(0, days - 1) for days in LOOKBACK_WINDOWS_DAYS
    }
    for name, in_window in windows.items():
        aggregates[f"purchases_{name}"] = count_if(in_window)
        aggregates[f"spent_{name}"] = sum_money(when(in_window, amount))
    customers = purchases.groupBy("customer_id").agg(
        total_spend_between(*label_window).alias("future_value"),
        count_if(col("purchase_date").between(*label_window)).alias("future_purchases"),
        to_flag(count_if(age_days.between(-CHURN_DAYS, -1)) == 0).alias("churned"),
        bool_or(is_historical).alias("had_bought"),
        *(
            clamped_log1p(expr).alias(_FEATURE_PREFIX + name)
            for name, expr in aggregates.items()
        ),
    )
    return customers.filter("had_bought").drop("had_bought")


def fit_churn(training: DataFrame) -> Predictor:
    """Fit a logistic regression for ``churned`` on all feature columns of ``training``."""
    return fit(logistic, training, get_feature_columns(training), "churned")


@dataclass(frozen=True)
class ConditionalSpendModel:
    """A model of customer spend, conditional on the spend being positive.

    It is fitted on the log scale. ``smearing``, the mean ratio of actual to estimated amounts,
    corrects the retransformation bias (Duan, 1983).
    """

    log_amount: Predictor
    smearing: float

    @classmethod
    def train(
        cls, training: DataFrame, spent: str, weight_col: str | None = None
    ) -> Self:
        """Fit the positive amounts in ``spent`` on all feature columns of ``training``."""
        buyers = training.filter(col(spent) > 0).withColumn("log_amount", log(spent))
        log_model = fit(
            ridge, buyers, get_feature_columns(training), "log_amount", weight_col
        )
        ratio = exp(col("log_amount") - col("estimate"))
        mean_ratio = (
            safe_divide(F.sum(ratio * col(weight_col)), F.sum(weight_col))
            if weight_col
            else avg(ratio)
        )
        [[smearing]] = log_model.predict(buyers, "estimate").agg(mean_ratio).collect()
        return cls(log_model, smearing or 0.0)

    def predict(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add the expected amount as ``output_col``."""
        amount = exp(least(output_col, lit(MAX_LOG_SPEND))) * self.smearing
        return self.log_amount.predict(rows, output_col).withColumn(output_col, amount)


@dataclass(frozen=True)
class TwoPartSpendModel:
    """A two-part model of expected spend: purchase probability times conditional spend."""

    buys: Predictor
    amount: ConditionalSpendModel

    @classmethod
    def train(
        cls, training: DataFrame, spent: str, weight_col: str | None = None
    ) -> Self:
        """Fit both parts on all feature columns of ``training``, with ``spent`` as the target."""
        labelled_df = training.withColumn("bought", to_flag(col(spent) > 0))
        purchase_model = fit(
            logistic, labelled_df, get_feature_columns(training), "bought", weight_col
        )
        return cls(
            purchase_model, ConditionalSpendModel.train(training, spent, weight_col)
        )

    def predict(
        self, rows: DataFrame, probability_col: str, spend_col: str
    ) -> DataFrame:
        """Add purchase probability as ``probability_col`` and expected spend as ``spend_col``."""
        scored_df = self.amount.predict(
            self.buys.predict(rows, probability_col), spend_col
        )
        return scored_df.withColumn(spend_col, col(probability_col) * col(spend_col))


@dataclass(frozen=True)
class CustomerForecastModel:
    """Forecasts a customer's next-quarter churn probability and next-year spend."""

    churn: Predictor
    spending: TwoPartSpendModel

    @classmethod
    def train(cls, training: DataFrame) -> Self:
        """Fit both models on the output of ``build_purchase_features`` and any extra features."""
        trainers = [fit_churn, partial(TwoPartSpendModel.train, spent="future_value")]
        return cls(
            *map_concurrently(
                training.sparkSession, lambda trainer: trainer(training), trainers
            )
        )

    def predict(self, rows: DataFrame, churn_col: str, spend_col: str) -> DataFrame:
        """Add churn probability as ``churn_col`` and expected spend as ``spend_col``."""
        return self.spending.predict(
            self.churn.predict(rows, churn_col), "purchase_chance", spend_col
        )


def _with_features(rows: DataFrame, **features: Column) -> DataFrame:
    return rows.withColumns(
        {_FEATURE_PREFIX + name: value for name, value in features.items()}
    )
