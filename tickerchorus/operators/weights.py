"""Compute portfolio weights from monthly picks. Every window is partitioned by portfolio and month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickerchorus import defaults
from tickerchorus.functions.numeric import round_half_even, round_sum
from tickerchorus.operators.signals import MODEL_KEY, COMMUNITY_MONTH_KEY, SIGNAL_SCORE


def with_smoothed_weights(
    picks: DataFrame,
    smoothing: float | Column = defaults.SMOOTHING,
    runs: Sequence[str] = MODEL_KEY,
) -> DataFrame:
    """Add ``weight = (score + smoothing) / (sum of scores + smoothing * pick count)``, rounded to five decimals.

    More smoothing moves a month towards equal weights. A score below ``-smoothing`` gives a negative
    weight, and a month whose denominator is zero gets null weights.
    """
    month_window = _full_month_window(runs)
    denominator = round_sum(
        F.sum(SIGNAL_SCORE).over(month_window)
        + F.count("*").over(month_window) * smoothing
    )
    return picks.withColumn(
        "weight",
        round_half_even(F.try_divide(F.col(SIGNAL_SCORE) + smoothing, denominator), 5),
    )


def with_percentages(weights: DataFrame, runs: Sequence[str] = MODEL_KEY) -> DataFrame:
    """Add ``weight_pct`` at two decimals, assigning the rounding residual to the last pick so a month sums to 100."""
    month_window = _full_month_window(runs)
    percent = F.col("weight_pct")
    residual = round_half_even(100 - F.sum(percent).over(month_window), 2)
    is_last = F.col("rank") == F.max("rank").over(month_window)
    return weights.withColumn(
        "weight_pct", round_half_even(F.col("weight") * 100, 2)
    ).withColumn(
        "weight_pct",
        F.when(is_last, round_half_even(percent + residual, 2)).otherwise(percent),
    )


def compute_portfolio_weights(
    picks: DataFrame,
    smoothing: float = defaults.SMOOTHING,
    max_holdings: int = defaults.MAX_HOLDINGS,
    runs: Sequence[str] = MODEL_KEY,
) -> DataFrame:
    """Compute smoothed weights and percentages for the picks up to rank ``max_holdings``."""
    holdings = picks.filter(F.col("rank") <= max_holdings)
    return with_percentages(with_smoothed_weights(holdings, smoothing, runs), runs)


def cap_weights(
    holdings: DataFrame, cap: float = 0.2, runs: Sequence[str] = MODEL_KEY
) -> DataFrame:
    """Limit each long holding to ``cap`` and redistribute the excess proportionally.

    Adds the original ``share`` and the ``capped_weight``. Iterative capping and redistribution has
    a closed-form solution: if the j largest holdings are capped, the rest are scaled by
    ``(1 - j * cap) / their total weight``, and the iteration converges to the largest such factor.
    A month with too few holdings to satisfy the cap is weighted equally.
    """
    weight = F.col("weight")
    ascending_window = Window.partitionBy(*runs, *COMMUNITY_MONTH_KEY).orderBy(
        weight, "ticker"
    )
    cumulative_window = ascending_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    month_window = ascending_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    holding_count = F.count("*").over(month_window)
    larger_holding_count = holding_count - F.row_number().over(ascending_window)
    scaled_weight = F.least(F.lit(cap), F.max("_factor").over(month_window) * weight)
    return (
        holdings.filter(round_sum(weight) > 0)
        .withColumn(
            "_factor",
            (1 - larger_holding_count * cap) / F.sum(weight).over(cumulative_window),
        )
        .withColumns(
            {
                "share": weight / F.sum(weight).over(month_window),
                "capped_weight": F.when(
                    holding_count * cap <= 1, 1 / holding_count
                ).otherwise(scaled_weight),
            }
        )
        .drop("_factor")
    )


def _full_month_window(runs: Sequence[str]) -> WindowSpec:
    """Return a window over all picks in a month, ordered by rank so floating-point sums are deterministic."""
    rank_window = Window.partitionBy(*runs, *COMMUNITY_MONTH_KEY).orderBy("rank")
    return rank_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
