"""Logistic regression by Newton's method, for a few features and any number of rows.

Each iteration computes the loss, gradient and Hessian in one aggregation. The Newton step estimates
the remaining distance to the optimum, so the convergence check holds even where the loss is flat.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    exp,
    flatten,
    greatest,
    lit,
    log1p,
    tanh,
    transform,
    zip_with,
)

from winback.models.predictor import Predictor

TOLERANCE = 1e-5
MAX_PASSES = 100

# Summarizer.sum needs a positive total weight, even when every probability saturates at 0 or 1.
_MIN_CURVATURE = 1e-18


class ConvergenceError(RuntimeError):
    """Raised when a fit fails to converge."""


def fit_logistic(rows: DataFrame, features: Sequence[str], label: str) -> Predictor:
    """Minimise the summed log loss plus half the squared coefficients, to within ``TOLERANCE``.

    The intercept is not penalised. ``rows`` must have no nulls and is scanned once per iteration.
    """
    [[min_label, max_label]] = rows.agg(F.min(label), F.max(label)).collect()
    if min_label == max_label:
        return Predictor(tuple(features), constant=float(min_label or 0))
    inputs = array(lit(1.0), *(col(name).cast("double") for name in features))
    design_df = rows.select(col(label).alias("label"), inputs.alias("inputs"))
    penalty = np.array([0.0] + [1.0] * len(features))
    weights = np.zeros(len(penalty))
    step = np.zeros(len(penalty))
    best_loss = np.inf
    for _ in range(MAX_PASSES):
        trial_weights = weights + step
        loss, gradient, hessian = _compute_loss_and_derivatives(
            design_df, trial_weights
        )
        loss += penalty @ trial_weights**2 / 2
        if loss > best_loss * (1 + 1e-10):
            step /= 2
            continue
        weights, best_loss = trial_weights, loss
        step = -np.linalg.solve(
            hessian + np.diag(penalty), gradient + penalty * weights
        )
        if np.abs(step).max() < TOLERANCE:
            intercept, *coefficients = (weights + step).tolist()
            return Predictor(
                tuple(features), constant=intercept, log_odds=tuple(coefficients)
            )
    raise ConvergenceError(
        f"The fit of {label} was still moving after {MAX_PASSES} passes"
    )


def _compute_loss_and_derivatives(
    design_df: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    def scale_inputs(factor: Column) -> Column:
        return transform("inputs", lambda value: value * factor)

    products = zip_with("inputs", lit(weights), lambda value, weight: value * weight)
    dot_product = aggregate(products, lit(0.0), lambda acc, x: acc + x)
    margin, label = col("margin"), col("label")
    probability = (1 + tanh(margin / 2)) / 2
    terms_df = design_df.withColumn("margin", dot_product).withColumns(
        {"error": probability - label, "curvature": probability * (1 - probability)}
    )
    loss = greatest(margin, lit(0.0)) + log1p(exp(-F.abs(margin))) - label * margin
    outer_product = flatten(transform("inputs", scale_inputs))
    [[total_loss, gradient, hessian]] = terms_df.agg(
        F.sum(loss),
        Summarizer.sum(array_to_vector(scale_inputs(col("error")))),
        Summarizer.sum(
            array_to_vector(outer_product), greatest("curvature", lit(_MIN_CURVATURE))
        ),
    ).collect()
    return total_loss, gradient.toArray(), hessian.toArray().reshape(len(weights), -1)
