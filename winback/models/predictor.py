"""Utilities to fit, apply and persist Spark ML models using named feature columns."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    GBTRegressionModel,
    LinearRegression,
    LinearRegressionModel,
    RandomForestRegressionModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, lit

from winback.runtime import map_concurrently
from winback.sources import files
from winback.sources.versions import Versions

MAX_ITERATIONS = 1000

_MODEL_CLASSES = {
    model_class.__name__: model_class
    for model_class in (
        GBTRegressionModel,
        LinearRegressionModel,
        LogisticRegressionModel,
        RandomForestClassificationModel,
        RandomForestRegressionModel,
    )
}

# Builds an estimator given the training row count.
EstimatorFactory = Callable[[int], Estimator]


class ModelsMissingError(RuntimeError):
    """Raised when scoring is requested but the model directory has no saved models."""


@dataclass(frozen=True)
class Predictor:
    """A fitted model and its feature columns.

    Without a Spark ML ``model``, this is a logistic model with ``log_odds`` as coefficients and
    ``constant`` as the intercept. If the training label had a single value, it predicts ``constant``.
    """

    features: tuple[str, ...]
    model: Model | None = None
    constant: float = 0.0
    log_odds: tuple[float, ...] = ()

    def predict(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col`` with the positive-class probability or the regression prediction."""
        if self.log_odds:
            margin = sum(
                (col(n) * w for n, w in self.coefficients().items()), self.constant
            )
            return rows.withColumn(output_col, 1 / (1 + exp(-margin)))
        if self.model is None:
            return rows.withColumn(output_col, lit(self.constant))
        is_classifier = self.model.hasParam("probabilityCol")
        prediction = (
            vector_to_array("probability")[1] if is_classifier else col("prediction")
        )
        scored = self.model.transform(_assemble_features(rows, self.features))
        return scored.select(*rows.columns, prediction.alias(output_col))

    def coefficients(self) -> dict[str, float]:
        """Return linear model coefficients by feature, or an empty dict for a constant predictor."""
        values = (
            self.model.coefficients.toArray().tolist() if self.model else self.log_odds
        )
        return dict(zip(self.features, values))

    def importances(self) -> dict[str, float]:
        """Return a tree model's feature importances, or all zeros if there are no splits."""
        if self.model is None:
            return dict.fromkeys(self.features, 0.0)
        return dict(
            zip(self.features, self.model.featureImportances.toArray().tolist())
        )


def logistic(rows: int) -> Estimator:
    """Build a logistic regression estimator with L2 regularisation equivalent to C = 1.

    The objective is the summed log loss plus half the squared coefficients. Spark averages the
    loss, so the penalty must be divided by the row count.
    """
    return LogisticRegression(
        regParam=1 / rows, standardization=False, maxIter=MAX_ITERATIONS
    )


def ridge(rows: int) -> Estimator:
    """Build a single-pass ridge estimator whose weak L2 penalty keeps small datasets solvable."""
    return LinearRegression(regParam=1 / rows, solver="normal")


def fit(
    estimator_factory: EstimatorFactory,
    rows: DataFrame,
    features: Sequence[str],
    label_col: str,
    weight_col: str | None = None,
) -> Predictor:
    """Fit a predictor of ``label_col`` from ``features``.

    The feature columns must not contain nulls. ``rows`` is scanned multiple times.
    """
    [[row_count, min_label, max_label]] = rows.agg(
        count("*"), F.min(label_col), F.max(label_col)
    ).collect()
    if min_label == max_label:
        return Predictor(tuple(features), constant=float(min_label or 0))
    estimator = estimator_factory(row_count).setLabelCol(label_col)
    if weight_col:
        estimator.setWeightCol(weight_col)
    return Predictor(tuple(features), estimator.fit(_assemble_features(rows, features)))


def save_predictors(
    spark: SparkSession,
    model_dir: str,
    predictors: Mapping[str, Predictor],
    **metadata: object,
) -> None:
    """Save predictors and ``metadata`` as a new version in ``model_dir``, keeping older versions."""
    version_dir = files.generate_unique_name("models")

    def save_predictor(name: str) -> dict:
        predictor = predictors[name]
        if predictor.model:
            predictor.model.save(files.join(model_dir, version_dir, name))
        model_type = type(predictor.model).__name__ if predictor.model else None
        return vars(predictor) | {"model": None, "kind": model_type}

    manifest = dict(
        zip(predictors, map_concurrently(spark, save_predictor, predictors))
    )
    version_log = Versions(spark, model_dir)
    version_log.publish(
        {"folder": version_dir, "predictors": manifest, "notes": metadata},
        version_log.latest(),
    )


def load_predictors(
    spark: SparkSession, model_dir: str
) -> tuple[dict[str, Predictor], dict]:
    """Load the predictors and metadata from the latest version in ``model_dir``."""
    version = Versions(spark, model_dir).latest()
    if version is None:
        raise ModelsMissingError(
            f"There are no trained models in {model_dir}; train them first"
        )
    manifest = version.content["predictors"]

    def load_predictor(name: str) -> Predictor:
        model_type = manifest[name]["kind"]
        path = files.join(model_dir, version.content["folder"], name)
        model = _MODEL_CLASSES[model_type].load(path) if model_type else None
        log_odds = tuple(manifest[name].get("log_odds", ()))
        return Predictor(
            tuple(manifest[name]["features"]),
            model,
            manifest[name]["constant"],
            log_odds,
        )

    return (
        dict(zip(manifest, map_concurrently(spark, load_predictor, manifest))),
        version.content["notes"],
    )


def _assemble_features(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        rows
    )
