"""Tree ensembles trained on the purchase log: two for lifetime value and one for churn."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml import Estimator
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from winback.defaults import CHURN_DAYS, SEED
from winback.functions.numbers import to_flag
from winback.models.predictor import Predictor, fit, load_predictors, save_predictors
from winback.models.preparation import fill_missing, fit_medians
from winback.runtime import create_local_dataframe, map_concurrently

FEATURES = (
    "purchase_amount_mean",
    "purchase_amount_std",
    "purchase_amount_count",
    "days_since_last_purchase_mean",
    "days_since_last_purchase_std",
    "is_eco_product_mean",
    "is_eco_product_sum",
    "sustainability_score_mean",
    "sustainability_score_max",
    "purchase_frequency_max",
    "customer_lifetime_days",
    "recency_days",
)

# Target column of each model.
TARGETS = {
    "clv_boosted": "actual_clv",
    "clv_forest": "actual_clv",
    "churn_forest": "churned",
}

# Models whose predictions are averaged in each CLV prediction mode.
CLV_MODELS_BY_MODE = {
    "boosted": ("clv_boosted",),
    "forest": ("clv_forest",),
    "ensemble": ("clv_boosted", "clv_forest"),
}


@dataclass(frozen=True)
class TreeHyperparameters:
    """Hyperparameters for the three tree models."""

    trees: int = 100
    boosted_depth: int = 6
    forest_depth: int = 10
    learning_rate: float = 0.1
    seed: int = SEED

    def estimator(self, model_name: str) -> Estimator:
        """Create the unfitted estimator for ``model_name``."""
        if model_name == "clv_boosted":
            return GBTRegressor(
                maxIter=self.trees,
                maxDepth=self.boosted_depth,
                stepSize=self.learning_rate,
                seed=self.seed,
            )
        forest_params = {
            "numTrees": self.trees,
            "maxDepth": self.forest_depth,
            "seed": self.seed,
        }
        if model_name == "clv_forest":
            return RandomForestRegressor(**forest_params, featureSubsetStrategy="all")
        return RandomForestClassifier(**forest_params, featureSubsetStrategy="sqrt")


def with_targets(aggregates: DataFrame, churn_days: int = CHURN_DAYS) -> DataFrame:
    """Add ``actual_clv`` (total spend) and ``churned`` (inactive for *more* than ``churn_days``)."""
    churned = to_flag(col("recency_days") > churn_days)
    return aggregates.withColumns(
        {"actual_clv": col("purchase_amount_sum"), "churned": churned}
    )


def fit_fill_values(aggregates: DataFrame) -> dict[str, float]:
    """Compute medians for imputing the double features; counts and day counts are never null."""
    double_cols = [
        name for name, dtype in aggregates.select(*FEATURES).dtypes if dtype == "double"
    ]
    return fit_medians(aggregates, double_cols)


@dataclass(frozen=True)
class LifetimeValueModels:
    """The models named in ``TARGETS``, with the fill values of their features."""

    spark: SparkSession
    predictors: dict[str, Predictor]
    fill_values: dict[str, float]

    @classmethod
    def train(
        cls,
        training: DataFrame,
        fill_values: dict[str, float],
        hyperparams: TreeHyperparameters,
    ) -> Self:
        """Fit the three models concurrently on customer aggregates that include the targets."""
        spark = training.sparkSession
        imputed_df = fill_missing(training, fill_values)

        def train_model(name: str) -> Predictor:
            return fit(
                lambda _: hyperparams.estimator(name),
                imputed_df,
                FEATURES,
                TARGETS[name],
            )

        predictors = dict(zip(TARGETS, map_concurrently(spark, train_model, TARGETS)))
        return cls(spark, predictors, fill_values)

    def score(self, aggregates: DataFrame, mode: str = "ensemble") -> DataFrame:
        """Add per-model CLV predictions, their mean ``clv_predicted``, and ``churn_probability``."""
        if mode not in CLV_MODELS_BY_MODE:
            raise ValueError(
                f"Unknown prediction mode {mode!r}; choose from {list(CLV_MODELS_BY_MODE)}"
            )
        scored_df = fill_missing(aggregates, self.fill_values)
        model_names = CLV_MODELS_BY_MODE[mode]
        for name in model_names:
            scored_df = self.predictors[name].predict(scored_df, name)
        scored_df = scored_df.withColumn(
            "clv_predicted", sum(map(col, model_names)) / len(model_names)
        )
        return self.predictors["churn_forest"].predict(scored_df, "churn_probability")

    def ranked_importances(self) -> DataFrame:
        """Rank each model's features by descending importance, breaking ties by name."""
        rows = []
        for name, predictor in self.predictors.items():
            ranked_features = sorted(
                predictor.importances().items(), key=lambda item: (-item[1], item[0])
            )
            rows += [
                (name, *item, rank)
                for rank, item in enumerate(ranked_features, start=1)
            ]
        schema = (
            "model_name string, feature string, importance double, importance_rank int"
        )
        return create_local_dataframe(self.spark, rows, schema)

    def save(self, model_dir: str) -> None:
        """Save the models, feature names and fill values as the latest version in ``model_dir``."""
        save_predictors(
            self.spark, model_dir, self.predictors, fill_values=self.fill_values
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load the latest models in ``model_dir``. Raises ``ModelsMissingError`` if none exist."""
        predictors, metadata = load_predictors(spark, model_dir)
        return cls(spark, predictors, metadata["fill_values"])
