"""Numeric expressions that are deterministic regardless of partitioning."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal places used when comparing sums with zero or with each other.
SUM_DECIMALS = 8


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def finite(value: Column) -> Column:
    """Replace NaN and infinities with null."""
    return F.when(is_finite(value), value)


def fixed_point_sum(value: Column, decimals: int = 18) -> Column:
    """Sum using fixed-point arithmetic, returning 0 if there are no values.

    Floating-point sums depend on row order, which would flip ties and sign tests between
    runs. Fixed-point sums can also be merged and subtracted later without drift. Zeros, which
    make up about half of all scores, skip the expensive decimal cast.
    """
    return F.coalesce(
        F.sum(F.when(value != 0, value.cast(f"decimal(38,{decimals})"))), F.lit(0)
    )


def round_sum(total: Column) -> Column:
    """Round a sum to ``SUM_DECIMALS`` decimal places and cast it to double."""
    return F.round(total, SUM_DECIMALS).cast("double")


def round_half_even(value: Column, decimals: int) -> Column:
    """Scale in binary floating point, round half to even and scale back, as NumPy does.

    Spark's ``round`` and ``bround`` use the decimal representation and differ on some halfway values.
    """
    scale = 10.0**decimals
    return normalize_negative_zero(F.rint(value * scale) / scale)


def normalize_negative_zero(value: Column) -> Column:
    """Replace -0.0 with 0.0, leaving other values unchanged."""
    return value + 0.0


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is zero within rounding error."""
    return F.when(
        round_sum(denominator) != 0,
        normalize_negative_zero(F.try_divide(numerator, denominator)),
    )


def relative_change(start: Column, end: Column) -> Column:
    """Return ``end / start - 1``, or null if ``start`` is zero."""
    return F.try_divide(end, start) - 1


def safe_corr(left: Column, right: Column) -> Column:
    """Compute the Pearson correlation, returning null instead of raising if either column is constant."""
    both_vary = (F.min(left) < F.max(left)) & (F.min(right) < F.max(right))
    return F.when(
        both_vary,
        F.try_divide(
            F.covar_pop(left, right), F.stddev_pop(left) * F.stddev_pop(right)
        ),
    )


def is_sampled(key: Column, seed: Column, fraction: float) -> Column:
    """Sample deterministically: true if the first 32 bits of the MD5 of ``seed:key`` are below ``fraction * 2**32``."""
    threshold = math.ceil(fraction * 2**32)
    digest = F.md5(F.concat(seed.cast("string"), F.lit(":"), key.cast("string")))
    return digest.isNotNull() if threshold >= 2**32 else digest < f"{threshold:08x}"
