"""Minimum covariance determinant (MCD) estimation for any number of groups of points, of any size.

The estimate is the mean and covariance of the fixed-fraction subset of a group with the smallest covariance
determinant. Each block of points runs a multi-start search, as in FAST-MCD (Rousseeuw and Van Driessen, 1999). The
best block estimate then initializes concentration steps (C-steps) over the whole group. Each step takes one pass: it
sums the points' moments in narrow distance bins ("rings") and computes the next estimate from the nearest bins.

Points are scaled so that one unit is the smallest meaningful spread, and 1 is added to every variance. This
regularization keeps near-constant features and duplicate points from making an estimate singular.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packhouse.llm.arrays import to_matrix
from packhouse.llm.staging import materialize
from packhouse.operators.joins import lookup_small, union_all

BLOCK_POINTS = 4096

_NUM_STARTS = 8
_MAX_STEPS = 30

# The search has converged when a C-step reduces the log-determinant by less than this.
_CONVERGENCE_TOLERANCE = 1e-3

_RINGS_PER_DOUBLING = 16

_ESTIMATE_SCHEMA = (
    "log_determinant double, centre array<double>, covariance array<double>"
)


class CovarianceEstimate(NamedTuple):
    centre: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> CovarianceEstimate:
        return cls(
            points.mean(axis=0), np.atleast_2d(np.cov(points, rowvar=False, bias=True))
        )

    @classmethod
    def from_row(cls, row: dict) -> CovarianceEstimate:
        return cls(
            np.array(row["centre"]),
            np.reshape(row["covariance"], (len(row["centre"]), -1)),
        )

    def as_row(self) -> dict:
        values = (
            self.log_determinant(),
            self.centre.tolist(),
            self.covariance.ravel().tolist(),
        )
        return dict(zip(("log_determinant", "centre", "covariance"), values))

    def log_determinant(self) -> float:
        return float(np.linalg.slogdet(self.covariance + np.eye(len(self.centre)))[1])

    def whitener(self, scale: float = 1.0) -> np.ndarray:
        """Return the lower triangular whitening matrix, which turns Mahalanobis distances into Euclidean distances."""
        return np.linalg.inv(
            np.linalg.cholesky(scale * self.covariance + np.eye(len(self.centre)))
        )

    def squared_distances(self, points: np.ndarray) -> np.ndarray:
        return np.square((points - self.centre) @ self.whitener().T).sum(axis=1)


def _wilson_hilferty_distribution(dof: int) -> NormalDist:
    """Return the Wilson-Hilferty normal approximation to the cube root of chi-square over its degrees of freedom."""
    return NormalDist(1 - 2 / (9 * dof), (2 / (9 * dof)) ** 0.5)


def chi_square_quantile(probability: float, dof: int) -> float:
    return dof * _wilson_hilferty_distribution(dof).inv_cdf(probability) ** 3


def _consistency_factor(support: float, n_dims: int) -> float:
    """Return the ratio of a normal distribution's covariance to that of its central ``support`` fraction."""
    cutoff = chi_square_quantile(support, n_dims)
    return support / _wilson_hilferty_distribution(n_dims + 2).cdf(
        (cutoff / (n_dims + 2)) ** (1 / 3)
    )


def fast_mcd(points: np.ndarray, support: float) -> CovarianceEstimate:
    """Run C-steps from the median and several random subsets, and return the estimate with the smallest determinant."""
    n_support = int(np.ceil(support * len(points)))
    n_dims = points.shape[1]
    rng = np.random.default_rng(0)

    def run_c_steps(estimate: CovarianceEstimate) -> CovarianceEstimate:
        log_det = np.inf
        for _ in range(_MAX_STEPS):
            estimate = CovarianceEstimate.of(
                points[
                    np.argpartition(estimate.squared_distances(points), n_support - 1)[
                        :n_support
                    ]
                ]
            )
            if (
                log_det - (log_det := estimate.log_determinant())
                < _CONVERGENCE_TOLERANCE
            ):
                break
        return estimate

    random_starts = [
        CovarianceEstimate.of(rng.choice(points, n_dims + 1))
        for _ in range(_NUM_STARTS - 1)
    ]
    median_start = CovarianceEstimate(
        np.median(points, axis=0), np.zeros((n_dims, n_dims))
    )
    return min(
        map(run_c_steps, [median_start, *random_starts]),
        key=CovarianceEstimate.log_determinant,
    )


def _fit_blocks(
    points: DataFrame, support: float, least_points: int, block_points: int
) -> DataFrame:
    """Randomly partition each group with at least ``least_points`` points into blocks and fit an estimate per block."""

    def fit_block(rows: pa.Table) -> pa.Table:
        matrix = to_matrix(rows["point"])
        matrix = matrix[np.lexsort(matrix.T)]
        block = {"group": rows["group"][0].as_py(), "points": matrix.tobytes()}
        return pa.Table.from_pylist([block | fast_mcd(matrix, support).as_row()])

    group_sizes = materialize(
        points.groupBy("group").count().filter(F.col("count") >= least_points)
    )
    block_id = F.pmod("salt", F.ceil(F.col("count") / block_points)).alias("block")
    salted = lookup_small(points, group_sizes, "group", how="inner").select(
        "group", block_id, "point"
    )
    return salted.groupBy("group", "block").applyInArrow(
        fit_block, f"group string, points binary, {_ESTIMATE_SCHEMA}"
    )


def _run_concentration_step(
    blocks: DataFrame, estimates: DataFrame, n_dims: int, support: float
) -> DataFrame:
    """Run one C-step on all points of the groups in ``estimates``, where ``reached`` is the last log-determinant."""
    rows, columns = np.triu_indices(n_dims + 1)
    moment_cols = [f"moment_{row}_{column}" for row, column in zip(rows, columns)]

    def sum_moments_by_bin(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[row : row + 1].to_pylist()[0]
            for batch in batches
            for row in range(len(batch))
        ):
            points = np.frombuffer(block["points"]).reshape(-1, n_dims)
            distances = CovarianceEstimate.from_row(block).squared_distances(points)
            bins, bin_idx = np.unique(
                np.floor(_RINGS_PER_DOUBLING * np.log2(distances + 0.1)),
                return_inverse=True,
            )
            augmented = np.column_stack([np.ones(len(points)), points])
            sums = (
                np.bincount(bin_idx, augmented[:, row] * augmented[:, column])
                for row, column in zip(rows, columns)
            )
            keys = {name: [block[name]] * len(bins) for name in ("group", "reached")}
            yield pa.record_batch(
                {**keys, "ring": bins, **dict(zip(moment_cols, sums))}
            )

    def fit_nearest_bins(bins: pa.Table) -> pa.Table:
        sums = np.column_stack(bins.sort_by("ring").select(moment_cols).columns)
        counts = sums[:, 0]
        weights = np.clip(
            (np.ceil(support * counts.sum()) - (np.cumsum(counts) - counts)) / counts,
            0,
            1,
        )
        means = np.zeros((n_dims + 1, n_dims + 1))
        means[rows, columns] = means[columns, rows] = (
            weights @ sums / (weights @ counts)
        )
        estimate = CovarianceEstimate(
            means[0, 1:], means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
        )
        state = {
            "group": bins["group"][0].as_py(),
            "settled": bins["reached"][0].as_py() - estimate.log_determinant()
            < _CONVERGENCE_TOLERANCE,
            "whitener": estimate.whitener(_consistency_factor(support, n_dims))
            .ravel()
            .tolist(),
        }
        return pa.Table.from_pylist([state | estimate.as_row()])

    moments_schema = ", ".join(
        [
            "group string",
            *(f"{name} double" for name in ("reached", "ring", *moment_cols)),
        ]
    )
    with_estimates = lookup_small(
        blocks.select("group", "points"), estimates, "group", how="inner"
    )
    partial_sums = with_estimates.mapInArrow(sum_moments_by_bin, moments_schema)
    bin_sums = partial_sums.groupBy("group", "reached", "ring").agg(
        *(F.sum(name).alias(name) for name in moment_cols)
    )
    output_schema = (
        f"group string, settled boolean, whitener array<double>, {_ESTIMATE_SCHEMA}"
    )
    return bin_sums.groupBy("group").applyInArrow(fit_nearest_bins, output_schema)


def fit_groups(
    points: DataFrame,
    n_dims: int,
    support: float,
    least_points: int,
    block_points: int = BLOCK_POINTS,
) -> DataFrame:
    """Fit an MCD estimate per group from (group, salt, point) rows and return (group, centre, whitener) rows.

    The salt can be any random long. Groups with fewer than ``least_points`` points are omitted. The whitening matrix
    is scaled so that the squared distances of normally distributed data follow the chi-square distribution.
    """
    if not 0.5 <= support < 1:
        raise ValueError("The support must be at least 0.5 and less than 1.")
    blocks = materialize(_fit_blocks(points, support, least_points, block_points))
    best = blocks.groupBy("group").agg(
        F.min(F.struct("log_determinant", "centre", "covariance")).alias("best")
    )
    active = materialize(
        best.select(
            "group", "best.centre", "best.covariance", F.lit(np.inf).alias("reached")
        )
    )
    converged = []
    for _ in range(_MAX_STEPS):
        estimates = materialize(
            _run_concentration_step(blocks, active, n_dims, support)
        )
        active = estimates.filter("NOT settled").selectExpr(
            "group", "centre", "covariance", "log_determinant reached"
        )
        converged.append(estimates.filter("settled"))
        if active.isEmpty():
            break
    return union_all([*converged, estimates.filter("NOT settled")]).select(
        "group", "centre", "whitener"
    )


def mahalanobis(
    point_col: str, centre_col: str, whitener_col: str, n_dims: int
) -> Column:
    """Return the Mahalanobis distance between a point and an estimate from ``fit_groups``."""

    def build_component_sql(row: int) -> str:
        terms = (
            f"{whitener_col}[{row * n_dims + i}] * ({point_col}[{i}] - {centre_col}[{i}])"
            for i in range(row + 1)
        )
        return " + ".join(terms)

    return F.sqrt(
        F.expr(
            " + ".join(f"pow({build_component_sql(row)}, 2)" for row in range(n_dims))
        )
    )
