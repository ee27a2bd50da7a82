"""Regression solvers for cases that Spark's aggregates and ``pyspark.ml`` do not cover."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labourtide.operators.lines import linear_fit_aggs

# Fraction of the outlier weight used in a step: 0 is Newton's method, 1 is iteratively reweighted least squares.
_DAMPING_FACTORS = (0.0, 1e-6, 1e-4, 1e-2, 1.0)
# When nearly every point is an outlier the loss is almost flat, so larger steps are needed to make progress.
_STEP_MULTIPLIERS = (1, 4, 32)
# Relative differences below this are treated as floating-point error.
_ROUNDING_TOLERANCE = 1e-12


def fit_least_squares(
    df: DataFrame, terms: Sequence[Column], outcome: Column
) -> tuple[int, list | None]:
    """Return the row count and least-squares coefficients; the coefficients are ``None`` for collinear terms.

    Uses tall-skinny QR (Demmel et al., 2012): each task reduces its rows to a small triangular factor, and the
    factors are combined. This takes a single pass and, unlike the normal equations, is accurate enough to
    distinguish a singular design matrix from one that is ill-conditioned due to an extreme outlier.
    """
    n_cols = len(terms) + 1

    def factorize_partition(batches):
        r_factor, n_points = np.zeros((n_cols, n_cols)), 0
        for batch in batches:
            rows = np.column_stack([column.to_numpy() for column in batch.columns])
            r_factor = np.linalg.qr(np.vstack([r_factor, rows]), mode="r")
            n_points += len(rows)
        yield pa.RecordBatch.from_pydict(
            {"n_points": [n_points], "factor": [r_factor.ravel()]}
        )

    design_df = df.select(
        *(
            term.cast("double").alias(f"c{i}")
            for i, term in enumerate([*terms, outcome])
        )
    )
    partials = design_df.mapInArrow(
        factorize_partition, "n_points bigint, factor array<double>"
    ).collect()
    n_points = sum(row.n_points for row in partials)
    if n_points < len(terms):
        return n_points, None

    r_factor = np.linalg.qr(
        np.reshape([row.factor for row in partials], (-1, n_cols)), mode="r"
    )
    design_r = r_factor[:-1, :-1]
    projected_y = r_factor[:-1, -1]
    col_norms = np.linalg.norm(design_r, axis=0)
    if not col_norms.all() or np.linalg.matrix_rank(
        design_r / col_norms, tol=_ROUNDING_TOLERANCE
    ) < len(terms):
        return n_points, None
    return n_points, np.linalg.solve(design_r, projected_y).tolist()


class _LossEvaluation(NamedTuple):
    """Huber loss for a candidate line, with the negative gradient (``pull``) and curvatures for the next step."""

    loss: float
    line: np.ndarray
    pull: np.ndarray
    inlier_curvature: np.ndarray
    outlier_curvature: np.ndarray


def fit_huber_line(
    df: DataFrame, predictor: str, outcome: str, threshold: float, max_iter: int = 200
) -> tuple[float, float] | None:
    """Return the slope and intercept that minimize the Huber loss at a fixed threshold, or ``None`` if undetermined.

    ``pyspark.ml`` always estimates a scale along with the coefficients, which is a different model. Each pass
    over ``df`` evaluates several steps at once: the Newton step reaches the optimum once the outliers are
    identified, and the reweighted step never increases the loss. It usually converges in a few passes.
    """
    x, y = F.col(predictor), F.col(outcome)
    slope, intercept, x_mean, x_std = df.agg(
        *linear_fit_aggs(x, y), F.avg(x), F.stddev_pop(x)
    ).first()
    if slope is None:
        return None

    scaled_df = df.select(((x - x_mean) / x_std).alias("x"), y.alias("y"))
    best = _select_best_candidate(
        scaled_df, [np.array([intercept + slope * x_mean, slope * x_std])], threshold
    )
    for _ in range(max_iter):
        steps = [
            np.linalg.pinv(best.inlier_curvature + damping * best.outlier_curvature)
            @ best.pull
            for damping in _DAMPING_FACTORS
        ]
        if np.abs(steps).max() <= 1e-11 * (threshold + np.abs(best.line).max()):
            break
        candidates = [
            best.line + multiplier * step
            for step in steps
            for multiplier in _STEP_MULTIPLIERS
        ]
        evaluation = _select_best_candidate(scaled_df, candidates, threshold)
        if evaluation.loss >= best.loss:
            break
        best = evaluation
    else:
        raise RuntimeError(f"The robust line did not settle in {max_iter} passes")
    scaled_intercept, scaled_slope = best.line.tolist()
    return scaled_slope / x_std, scaled_intercept - scaled_slope / x_std * x_mean


def _select_best_candidate(
    df: DataFrame, candidates: Sequence[np.ndarray], threshold: float
) -> _LossEvaluation:
    """Evaluate all candidate lines in one aggregation and return the one with the lowest loss."""
    x, residual = F.col("x"), F.col("residual")
    abs_residual = F.abs(residual)
    is_inlier = abs_residual <= threshold
    clipped = F.when(is_inlier, residual).otherwise(F.signum(residual) * threshold)
    weights = (
        is_inlier.cast("double"),
        F.when(is_inlier, 0.0).otherwise(threshold / abs_residual),
    )
    candidate_cols = F.posexplode(F.lit([line.tolist() for line in candidates])).alias(
        "number", "line"
    )
    sums_df = (
        df.select("*", candidate_cols)
        .withColumn("residual", F.col("y") - F.col("line")[0] - F.col("line")[1] * x)
        .groupBy("number")
        .agg(
            F.sum(clipped * (residual - clipped / 2)).alias("loss"),
            F.array(F.sum(clipped), F.sum(clipped * x)).alias("pull"),
            *(
                F.array(F.sum(w), F.sum(w * x), F.sum(w * x), F.sum(w * x * x))
                for w in weights
            ),
        )
    )
    rows = sorted(sums_df.collect())
    # Near the optimum the losses differ only by rounding error, so break ties by gradient norm.
    loss_cutoff = min(row.loss for row in rows) * (1 + _ROUNDING_TOLERANCE)
    tied_rows = (row for row in rows if row.loss <= loss_cutoff)
    index, loss, neg_grad, *curvatures = min(
        tied_rows, key=lambda row: np.linalg.norm(row.pull)
    )
    return _LossEvaluation(
        loss,
        candidates[index],
        np.array(neg_grad),
        *(np.reshape(c, (2, 2)) for c in curvatures),
    )
