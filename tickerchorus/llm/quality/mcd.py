"""Minimum covariance determinant (MCD) estimation for any number of strata at once.

Concentration steps (Rousseeuw and Van Driessen, Technometrics 1999) start from the coordinate-wise median. Each
step is one partial aggregation of moments by distance bin, so large strata do not cause task skew.
Estimates are stored in a DataFrame, with matrices flattened in row-major order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tickerchorus.llm.frames import broadcast_if_small
from tickerchorus.runtime import materialize

BINS_PER_LOG_UNIT = 32


def fit(
    points: DataFrame,
    resolutions: Sequence[float],
    support: float,
    min_points: int,
    tolerance: float = 0.01,
) -> DataFrame:
    """Fit one ``estimate`` for each ``stratum`` that has at least ``min_points`` rows with a ``point``.

    Each estimate uses the most concentrated ``support`` fraction of the points. Squared ``resolutions`` are added
    to the variances so the covariance stays invertible when a feature is constant on that subset. Iteration stops
    once no log-determinant decreases by more than ``tolerance``, which is guaranteed because they are bounded
    below. The result has a broadcast hint if it is small.
    """
    dim = len(resolutions)
    # Round to limit the number of distinct values that the exact median has to track.
    medians = F.array(
        *(
            F.median(F.rint(F.col("point")[n] * 4 / r)) * r / 4
            for n, r in enumerate(resolutions)
        )
    )
    precision = F.lit(
        [(i == j) / resolutions[i] ** 2 for i, j in product(range(dim), repeat=2)]
    )
    initial_estimate = F.struct(
        medians.alias("center"),
        precision.alias("precision"),
        F.lit(math.inf).alias("log_det"),
    )
    strata = points.groupBy("stratum").agg(
        initial_estimate.alias("estimate"), F.count("*").alias("points")
    )
    estimates = materialize(strata.filter(F.col("points") >= min_points).drop("points"))
    size_bytes = (
        estimates.agg(F.sum(F.octet_length("stratum") + 8 * (dim + 2) ** 2)).first()[0]
        or 0
    )
    gain = math.inf if size_bytes else 0.0
    while gain > tolerance:
        observation = Observation()
        updated_df = _run_concentration_step(
            points.join(broadcast_if_small(estimates, size_bytes), "stratum"),
            resolutions,
            support,
        )
        estimates = materialize(
            updated_df.observe(observation, F.max("gain").alias("gain")).drop("gain")
        )
        gain = observation.get["gain"]
    return broadcast_if_small(estimates, size_bytes)


def squared_distance(dim: int) -> Column:
    """Compute the squared Mahalanobis distance of the ``dim``-dimensional ``point`` column under ``estimate``."""
    deviations = [f"(point[{n}] - estimate.center[{n}])" for n in range(dim)]
    terms = (
        f"{1 + (i != j)} * estimate.precision[{i * dim + j}] * {deviations[i]} * {deviations[j]}"
        for i, j in combinations_with_replacement(range(dim), 2)
    )
    return F.expr(" + ".join(terms))


def _run_concentration_step(
    points: DataFrame, resolutions: Sequence[float], support: float
) -> DataFrame:
    """Refit each stratum to its closest points, giving the outermost included bin a fractional weight."""
    dim = len(resolutions)
    moments = {f"x{n}": f"point[{n}]" for n in range(dim)}
    moments |= {
        f"x{i}_{j}": f"point[{i}] * point[{j}]"
        for i, j in combinations_with_replacement(range(dim), 2)
    }
    distance_bin = F.floor(F.log1p(squared_distance(dim)) * BINS_PER_LOG_UNIT).alias(
        "band"
    )
    sums = (F.expr(f"sum({term}) as {name}") for name, term in moments.items())
    prev_log_det = F.col("estimate.log_det").alias("before")
    bins_df = points.groupBy("stratum", prev_log_det, distance_bin).agg(
        F.count("*").alias("n"), *sums
    )

    stratum_window = Window.partitionBy("stratum")
    preceding_count = F.sum("n").over(stratum_window.orderBy("band")) - F.col("n")
    included_count = F.least(
        F.ceil(support * F.sum("n").over(stratum_window)) - preceding_count, F.col("n")
    )
    means = (
        F.expr(f"sum({name} * taken / n) / sum(taken) as {name}") for name in moments
    )
    moments_df = (
        bins_df.withColumn("taken", included_count)
        .filter("taken > 0")
        .groupBy("stratum", "before")
        .agg(*means)
    )

    # Consistency correction for normally distributed data, whose central subset underestimates the covariance.
    correction = support / chi_square_cdf(chi_square_quantile(support, dim), dim + 2)
    covariance = ", ".join(
        f"{correction}D * (x{min(i, j)}_{max(i, j)} - x{i} * x{j}) + {(i == j) * resolutions[i] ** 2}D"
        for i, j in product(range(dim), repeat=2)
    )
    center = F.array(*(f"x{n}" for n in range(dim)))
    inverse_df = moments_df.select(
        "stratum",
        "before",
        center.alias("center"),
        _invert_matrix(F.expr(f"array({covariance})"), dim),
    )
    log_det = F.least("inverse.log_det", "before")
    estimate = F.struct(
        "center", F.col("inverse.matrix").alias("precision"), log_det.alias("log_det")
    )
    return inverse_df.select(
        "stratum", estimate.alias("estimate"), (F.col("before") - log_det).alias("gain")
    )


def _invert_matrix(matrix: Column, dim: int) -> Column:
    """Invert a positive definite matrix by Gauss-Jordan elimination.

    Returns a struct with the inverse ``matrix`` and the input's ``log_det``.
    """

    def eliminate(state: Column, k: Column) -> Column:
        cells = state["matrix"]
        pivot = cells[k * (dim + 1)]

        def update_cell(cell: Column, index: Column) -> Column:
            row, column = F.floor(index / dim), index % dim
            scaled = F.when(column == k, 1.0).otherwise(cells[k * dim + column]) / pivot
            reduced = (
                F.when(column == k, 0.0).otherwise(cell) - cells[row * dim + k] * scaled
            )
            return F.when(row == k, scaled).otherwise(reduced)

        return F.struct(
            F.transform(cells, update_cell).alias("matrix"),
            (state["log_det"] + F.ln(pivot)).alias("log_det"),
        )

    initial_state = F.struct(matrix.alias("matrix"), F.lit(0.0).alias("log_det"))
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(dim - 1)), initial_state, eliminate
    ).alias("inverse")


def chi_square_cdf(x: float, dof: int) -> float:
    """Compute the chi-square CDF for ``x > 0`` using the series expansion of the incomplete gamma function."""
    shapes = (dof / 2 + n for n in range(100 + int(x)))
    return math.fsum(
        math.exp(shape * math.log(x / 2) - x / 2 - math.lgamma(shape + 1))
        for shape in shapes
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the inverse of ``chi_square_cdf`` by bisection."""
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high
