"""Fit a logistic regression to convergence to obtain interpretable, reusable weights.

With few features, Newton's method converges to full precision in about ten passes, each a single
aggregation. MLlib's L-BFGS takes more passes and stalls at lower precision.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, exp, greatest, lit, log1p

from delaylab.models.preparation import scale_features, scaled
from delaylab.operators import moments
from delaylab.sources.tables import create_local_table
from delaylab.workspace import cached, collect_aggregates

_INTERCEPT = "intercept"
_SCHEMA = "term string, weight double"
# Convergence is quadratic near the minimum, so a step this small leaves only rounding error.
_STEP_TOLERANCE = 1e-6
# A loss increase below this is rounding error and does not mean that the step overshot.
_LOSS_TOLERANCE = 1e-10


def fit_logistic_weights(
    train: DataFrame,
    label: str,
    inputs: Sequence[str],
    l2_penalty: float = 0.005,
    max_iter: int = 100,
) -> DataFrame:
    """Fit a logistic regression and return the ``weight`` of each input and the ``intercept``.

    Minimises the mean logistic loss plus ``l2_penalty`` times the sum of squared input weights.
    Inputs are scaled by their sample standard deviation, so weight magnitudes are comparable.
    The result is empty unless both classes are present.
    """
    spark = train.sparkSession
    with cached(train.select(label, *inputs)) as df:
        std_devs = collect_aggregates(
            df, **{name: moments.deviation(name) for name in df.columns}
        )
        if std_devs[label] == 0:
            return create_local_table(spark, [], _SCHEMA)
        scaled_df = scale_features({name: std_devs[name] for name in inputs}).transform(
            df
        )
        weights = _PenalisedLoss(
            scaled_df, label, [*map(scaled, inputs)], l2_penalty
        ).minimise(max_iter)
    return create_local_table(
        spark, zip([*inputs, _INTERCEPT], weights.tolist(), strict=True), _SCHEMA
    )


class _PenalisedLoss:
    """L2-regularised logistic loss as a function of the input weights followed by the intercept."""

    def __init__(
        self, rows: DataFrame, label: str, inputs: Sequence[str], l2_penalty: float
    ):
        self._rows = rows.withColumn(_INTERCEPT, lit(1.0))
        self._terms = [col(name) for name in (*inputs, _INTERCEPT)]
        self._ridge = np.diag([2 * l2_penalty] * len(inputs) + [0.0])

        actual = col(label)
        margin = col("margin")
        probability = col("chance")
        loss = greatest(margin, lit(0.0)) + log1p(exp(-F.abs(margin))) - actual * margin
        error = probability - actual
        variance = probability * (1 - probability)
        term_pairs = combinations_with_replacement(self._terms, 2)
        self._aggregates = {
            "loss": avg(loss),
            "gradient": array(*[avg(error * x) for x in self._terms]),
            "curvature": array(*[avg(variance * x * y) for x, y in term_pairs]),
        }

    def minimise(self, max_iter: int) -> np.ndarray:
        """Run Newton's method from zero weights, halving any step that increases the loss."""
        weights = step = np.zeros(len(self._terms))
        best_loss = np.inf
        for _ in range(max_iter):
            loss, gradient, hessian = self._at(weights + step)
            if loss > best_loss + _LOSS_TOLERANCE:
                step = step / 2
                continue
            weights = weights + step
            best_loss = loss
            step = np.linalg.solve(hessian, -gradient)
            if np.abs(step).max() <= _STEP_TOLERANCE:
                return weights + step
        raise ArithmeticError(f"The fit did not converge in {max_iter} passes")

    def _at(self, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        margin = sum(
            x * weight for x, weight in zip(self._terms, weights.tolist(), strict=True)
        )
        probability = 1 / (1 + exp(-col("margin")))
        scored = self._rows.withColumn("margin", margin).withColumn(
            "chance", probability
        )
        means = collect_aggregates(scored, **self._aggregates)
        hessian = np.zeros_like(self._ridge)
        upper_indices = np.triu_indices_from(hessian)
        hessian[upper_indices] = hessian.T[upper_indices] = means.curvature
        l2_grad = self._ridge @ weights
        return (
            means.loss + weights @ l2_grad / 2,
            means.gradient + l2_grad,
            hessian + self._ridge,
        )
