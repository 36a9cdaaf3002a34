"""Uplift modelling for retention messages, based on historical campaign data.

Historical treatment was not randomised, so each example is weighted by its estimated probability of
being in the opposite group. These overlap weights (Li, Morgan and Zaslavsky, 2018) lie between 0
and 1 and balance the treatment and control groups on the observed features. Unobserved confounders
can still bias the estimate; only a randomised campaign can rule that out.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from winback.defaults import CHURN_DAYS
from winback.functions.dates import days_between
from winback.functions.numbers import to_flag, null_to_zero, safe_divide
from winback.models.forecasts import TwoPartSpendModel, get_feature_columns
from winback.models.predictor import Predictor, fit, logistic
from winback.operators.churn import expand_by_cutoff
from winback.runtime import map_concurrently

# A customer counts as treated if sent an email of this type within this many days after a cutoff.
MESSAGE_TYPE = "retention"
MESSAGE_DAYS = 30


def with_treatment(
    snapshots: DataFrame, emails: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Add a ``treated`` flag that is 1 if a retention email was sent in the treatment window.

    The outcome window must start ``MESSAGE_DAYS`` after the cutoff, so that no order is attributed
    to a later email. Snapshots with a retention email in the outcome window are excluded from
    both groups.
    """

    def is_in_observation_window(cutoff: Column) -> Column:
        return days_between(cutoff, "sent_date").between(1, MESSAGE_DAYS + CHURN_DAYS)

    join_keys = ["cutoff_date", "customer_id"]
    retention_emails = expand_by_cutoff(
        emails.filter(col("campaign_type") == MESSAGE_TYPE),
        cutoffs,
        is_in_observation_window,
    )
    latest_emails = retention_emails.groupBy(*join_keys).agg(
        F.max(days_between("cutoff_date", "sent_date")).alias("day")
    )
    eligible = snapshots.join(latest_emails, join_keys, "left").filter(
        null_to_zero("day") <= MESSAGE_DAYS
    )
    return eligible.withColumn("treated", to_flag(col("day").isNotNull())).drop("day")


@dataclass(frozen=True)
class UpliftModel:
    """A T-learner: uplift is the difference between the treatment and control spend models."""

    propensity: Predictor
    messaged: TwoPartSpendModel
    left_alone: TwoPartSpendModel

    @classmethod
    def train(cls, examples: DataFrame) -> Self:
        """Train on examples with feature columns, ``treated`` and ``later_revenue``.

        If the treatment or control group is empty, a single pooled model is used and uplift is 0.
        """
        propensity_model = fit(
            logistic, examples, get_feature_columns(examples), "treated"
        )
        if propensity_model.model is None:
            pooled_model = TwoPartSpendModel.train(examples, "later_revenue")
            return cls(propensity_model, pooled_model, pooled_model)
        weighted = _with_propensity_weight(examples, propensity_model)

        def train_group(treated: int) -> TwoPartSpendModel:
            group = weighted.filter(col("treated") == treated)
            return TwoPartSpendModel.train(group, "later_revenue", "weight")

        return cls(
            propensity_model,
            *map_concurrently(examples.sparkSession, train_group, (1, 0))
        )

    def score(self, customers: DataFrame) -> DataFrame:
        """Add purchase probability and expected value under treatment and control, plus uplift."""
        control_scored = self.left_alone.predict(
            customers, "purchase_chance", "expected_value"
        )
        scored = self.messaged.predict(
            control_scored, "messaged_purchase_chance", "messaged_expected_value"
        )
        return scored.withColumns(
            {
                "purchase_uplift": col("messaged_purchase_chance")
                - col("purchase_chance"),
                "value_uplift": col("messaged_expected_value") - col("expected_value"),
            }
        )

    def validate(self, examples: DataFrame) -> DataFrame:
        """Compare predicted and observed uplift, grouped by whether predicted uplift is positive."""

        def weighted_purchase_rate(treated: int) -> Column:
            weight = when(col("treated") == treated, col("weight"))
            return safe_divide(
                F.sum(weight * to_flag(col("later_revenue") > 0)), F.sum(weight)
            )

        scored = self.score(_with_propensity_weight(examples, self.propensity))
        predicted_uplift = safe_divide(
            F.sum(col("weight") * col("purchase_uplift")), F.sum("weight")
        )
        return scored.groupBy(
            (col("purchase_uplift") > 0).alias("worth_messaging")
        ).agg(
            count("*").alias("examples"),
            F.sum("treated").alias("messaged"),
            predicted_uplift.alias("predicted_uplift"),
            (weighted_purchase_rate(1) - weighted_purchase_rate(0)).alias(
                "observed_uplift"
            ),
        )


def _with_propensity_weight(
    examples: DataFrame, propensity_model: Predictor
) -> DataFrame:
    weight = F.abs(col("treated") - col("propensity"))
    return propensity_model.predict(examples, "propensity").withColumn("weight", weight)
