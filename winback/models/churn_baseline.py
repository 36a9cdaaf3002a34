"""The baseline churn model: a logistic regression on the features of the cleaned extract.

Recency is a feature and also defines the label (target leakage), so this model describes past
churn rather than predicting future churn. See ``forecasts`` for the predictive model.
"""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from winback.functions.risk import predicted_churn_flag
from winback.models.newton import fit_logistic
from winback.models.predictor import Predictor, load_predictors, save_predictors
from winback.models.preparation import Standardizer
from winback.runtime import create_local_dataframe
from winback.sources import files
from winback.sources.scratch import materialize

NUMERIC_FEATURES = (
    "days_since_last_order",
    "customer_tenure_days",
    "total_revenue",
    "avg_order_value",
    "order_frequency",
    "product_diversity",
    "avg_discount",
    "high_value_customer",
    "recent_customer",
    "at_risk_recency",
    "low_frequency",
    "uses_promotions",
)
CATEGORICAL_FEATURES = ("acquisition_channel", "account_status")

NUM_TOP_FEATURES = 5


def fit_standardizer(
    customers: DataFrame, training: DataFrame | None = None
) -> Standardizer:
    """Fit the feature standardizer, computing its statistics on ``training`` only if given."""
    return Standardizer.fit(
        customers, NUMERIC_FEATURES, CATEGORICAL_FEATURES, measured_on=training
    )


@dataclass(frozen=True)
class ChurnBaseline:
    """A fitted logistic regression and the standardizer for its features."""

    scaling: Standardizer
    predictor: Predictor

    @classmethod
    def train(cls, customers: DataFrame, training: DataFrame) -> Self:
        """Fit on ``training`` to predict ``churned``; ``customers`` only supplies category levels."""
        standardizer = fit_standardizer(customers, training)
        scaled_df = materialize(
            standardizer.transform(training).select("churned", *standardizer.features)
        )
        return cls(
            standardizer, fit_logistic(scaled_df, standardizer.features, "churned")
        )

    def score(self, customers: DataFrame) -> DataFrame:
        """Standardize the features and add ``churn_probability`` and the 0/1 ``predicted`` flag."""
        scored_df = self.predictor.predict(
            self.scaling.transform(customers), "churn_probability"
        )
        return scored_df.withColumn(
            "predicted", predicted_churn_flag(scored_df.churn_probability)
        )

    def ranked_coefficients(self) -> DataFrame:
        """Rank features by absolute coefficient; empty if the training data had only one class."""
        coefficients = self.predictor.coefficients()
        ranked_features = sorted(
            coefficients, key=lambda name: (-abs(coefficients[name]), name)
        )
        rows = []
        for rank, name in enumerate(ranked_features, start=1):
            value = coefficients[name]
            direction = "raises" if value > 0 else "lowers"
            rows.append(
                (
                    name,
                    value,
                    math.exp(value),
                    rank,
                    rank <= NUM_TOP_FEATURES,
                    direction,
                )
            )
        return create_local_dataframe(
            self.scaling.codes.sparkSession,
            rows,
            "feature string, coefficient double, odds_ratio double, "
            "importance_rank int, top_five boolean, direction string",
        )

    def save(self, model_dir: str) -> None:
        """Save the model and its standardizer as the latest version in ``model_dir``."""
        standardizer_name = files.generate_unique_name("scaling")
        self.scaling.save(files.join(model_dir, standardizer_name))
        spark = self.scaling.codes.sparkSession
        save_predictors(
            spark, model_dir, {"churn": self.predictor}, scaling=standardizer_name
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load the latest model version from ``model_dir``."""
        predictors, metadata = load_predictors(spark, model_dir)
        standardizer = Standardizer.load(
            spark, files.join(model_dir, metadata["scaling"])
        )
        return cls(standardizer, predictors["churn"])
