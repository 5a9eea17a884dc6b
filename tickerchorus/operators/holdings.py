"""Normalize generated or user-supplied allocations into holdings whose weights sum to one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickerchorus.functions.dates import month_start
from tickerchorus.functions.numeric import finite, safe_divide

PORTFOLIO_KEY = ("model", "subreddit")


def allocation_rejection_reason() -> Column:
    """Return the rejection reason for an allocation row, or null if the row is valid."""
    return (
        F.when(F.col("subreddit").isNull(), "no community")
        .when(F.col("ticker").isNull(), "no ticker")
        .when(month_start().isNull(), "invalid month")
        .when(finite(F.col("weight")).isNull(), "weight is not a finite number")
    )


def filter_usable_allocations(allocations: DataFrame) -> DataFrame:
    """Drop invalid rows and upper-case the tickers."""
    return allocations.filter(allocation_rejection_reason().isNull()).withColumn(
        "ticker", F.upper("ticker")
    )


def get_rejected_allocations(allocations: DataFrame) -> DataFrame:
    """Return the rows excluded from a backtest, each with a rejection ``reason``."""
    return allocations.withColumn("reason", allocation_rejection_reason()).filter(
        F.col("reason").isNotNull()
    )


def aggregate_holdings(
    allocations: DataFrame, portfolio_key: Sequence[str] = PORTFOLIO_KEY
) -> DataFrame:
    """Sum the usable weights per portfolio, signal month and ticker.

    The result has at most one row per month and ticker for each portfolio, regardless of input size.
    """
    group_keys = [*portfolio_key, "year", "month", "ticker"]
    return (
        filter_usable_allocations(allocations)
        .groupBy(*group_keys)
        .agg(F.sum("weight").alias("weight"))
    )


def get_price_requirements(allocations: DataFrame) -> DataFrame:
    """Return each portfolio's tickers and the date window for which it needs prices.

    The window runs from the first signal month to the end of the month after the last signal.
    """
    portfolio_window = Window.partitionBy(*PORTFOLIO_KEY)
    return (
        filter_usable_allocations(allocations)
        .groupBy(*PORTFOLIO_KEY, "ticker")
        .agg(
            F.min(month_start()).alias("first_signal"),
            F.max(month_start()).alias("last_signal"),
        )
        .select(
            *PORTFOLIO_KEY,
            "ticker",
            F.min("first_signal").over(portfolio_window).alias("window_start"),
            F.last_day(
                F.add_months(F.max("last_signal").over(portfolio_window), 1)
            ).alias("window_end"),
        )
    )


def with_priced_flag(df: DataFrame, prices: DataFrame) -> DataFrame:
    """Add ``priced``: whether the ticker appears in the price table, even without a usable close."""
    priced_tickers = (
        prices.select("ticker").distinct().withColumn("priced", F.lit(True))
    )
    return df.join(priced_tickers, "ticker", "left").select(
        *df.columns, F.col("priced").isNotNull().alias("priced")
    )


def target_weight(portfolio_key: Sequence[str] = PORTFOLIO_KEY) -> Column:
    """Return a holding's share of its portfolio's total weight for the month, or null if the total is zero."""
    return safe_divide(
        F.col("weight"), F.sum("weight").over(signal_month_window(portfolio_key))
    )


def normalize(
    holdings: DataFrame, prices: DataFrame, portfolio_key: Sequence[str] = PORTFOLIO_KEY
) -> DataFrame:
    """Add ``priced``, ``target_weight`` and ``traded_weight``, the weight normalized over priced tickers only."""
    target = target_weight(portfolio_key)
    priced_weight = F.when(F.col("priced"), F.col("weight"))
    traded = F.when(
        target.isNotNull(),
        safe_divide(
            priced_weight, F.sum(priced_weight).over(signal_month_window(portfolio_key))
        ),
    )
    return with_priced_flag(holdings, prices).withColumns(
        {"target_weight": target, "traded_weight": traded}
    )


def signal_month_window(portfolio_key: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by portfolio and signal month."""
    return Window.partitionBy(*portfolio_key, "year", "month")
