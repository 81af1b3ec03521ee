"""Regression regularized towards a prior, so one estimator handles zero to billions of training rows."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

MAX_STEPS, TOLERANCE = 25, 1e-3
# Cap the step size: in logistic regression, a full Newton step can overshoot when far from the optimum.
_MAX_LOGISTIC_STEP = 2.0


def fit(
    training_df: DataFrame,
    label: str,
    prior: Mapping[str, float],
    reg_param: float,
    logistic: bool = False,
) -> Column:
    """Fit a regression and return its prediction column. ``label`` and the keys of ``prior`` are SQL expressions.

    A ridge penalty of ``reg_param`` shrinks each feature's coefficient towards its value in ``prior``. Each
    Newton step runs one aggregation of a few dozen sums, and a linear model needs only one step.
    """
    features = list(prior)
    prior_mean = np.array(list(prior.values()), float)

    def build_prediction(coefficients: np.ndarray) -> Column:
        linear_sql = " + ".join(
            f"{value:.17e}D * ({name})" for value, name in zip(coefficients, features)
        )
        return expr(f"1 / (1 + exp(-({linear_sql})))" if logistic else linear_sql)

    def sum_features(weight: str) -> str:
        return f"array({', '.join(f'coalesce(sum(({name}) * {weight}), 0D)' for name in features)})"

    variance = "fitted * (1 - fitted)" if logistic else "1D"
    moments = sum_features(f"({label} - fitted)"), *(
        sum_features(f"({name}) * {variance}") for name in features
    )
    coefficients = prior_mean.copy()
    for _ in range(MAX_STEPS if logistic else 1):
        predictions = training_df.withColumn("fitted", build_prediction(coefficients))
        neg_gradient, *hessian = predictions.selectExpr(*moments).first()
        regularized_hessian = np.array(hessian) + reg_param * np.eye(len(features))
        step = np.linalg.solve(
            regularized_hessian, neg_gradient - reg_param * (coefficients - prior_mean)
        )
        step_norm = np.abs(step).max()
        coefficients += (
            step / max(step_norm / _MAX_LOGISTIC_STEP, 1) if logistic else step
        )
        if step_norm < TOLERANCE:
            break
    return build_prediction(coefficients)
