"""Return, risk and turnover metrics for backtested portfolios."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerchorus import defaults
from tickerchorus.functions.dates import month_index
from tickerchorus.functions.numeric import relative_change
from tickerchorus.operators.backtest import Backtest
from tickerchorus.operators.comparison import with_benchmark_returns
from tickerchorus.operators.holdings import (
    PORTFOLIO_KEY,
    aggregate_holdings,
    target_weight,
)

TRADING_DAYS_PER_YEAR = 252


def return_summary(
    backtest: Backtest,
    prices: DataFrame,
    benchmarks: Sequence[str] = defaults.BENCHMARKS,
) -> DataFrame:
    """Compare each portfolio's total return with each benchmark's return over the same date range."""
    returns_df = with_benchmark_returns(backtest.returns(), prices, benchmarks)
    return returns_df.select(
        *backtest.keys,
        "benchmark",
        "start_date",
        "end_date",
        "total_return",
        "benchmark_return",
        (F.col("total_return") - F.col("benchmark_return")).alias("excess_return"),
    )


def portfolio_risk(backtest: Backtest) -> DataFrame:
    """Compute annualized ``volatility``, ``worst_day`` and ``max_drawdown`` for each equity curve."""
    date_window = Window.partitionBy(*backtest.keys).orderBy("date")
    value = F.col("value")
    previous_value = F.lag("value").over(date_window)
    running_peak = F.max(value).over(
        date_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    daily_metrics_df = backtest.curves().withColumns(
        {
            "change": F.when(
                previous_value > 0, relative_change(previous_value, value)
            ),
            "drawdown": 1 - F.try_divide(value, running_peak),
        }
    )
    return daily_metrics_df.groupBy(*backtest.keys).agg(
        F.count("change").alias("days"),
        F.round(F.stddev_samp("change") * math.sqrt(TRADING_DAYS_PER_YEAR), 10).alias(
            "volatility"
        ),
        F.round(F.min("change"), 10).alias("worst_day"),
        F.round(F.max("drawdown"), 10).alias("max_drawdown"),
    )


def benchmark_exposure(
    backtest: Backtest,
    prices: DataFrame,
    benchmarks: Sequence[str] = defaults.BENCHMARKS,
) -> DataFrame:
    """Measure market exposure by regressing each portfolio's daily returns on each benchmark's.

    ``beta`` is the slope and ``alpha`` is the annualized intercept. Returns that cross a month boundary are
    excluded because no positions are held between months. The benchmark must have a closing price on both days.
    """
    month_window = Window.partitionBy(*backtest.keys, F.trunc("date", "month")).orderBy(
        "date"
    )
    previous_value = F.lag("value").over(month_window)
    daily_returns_df = backtest.curves().select(
        *backtest.keys,
        F.lag("date").over(month_window).alias("start_date"),
        F.col("date").alias("end_date"),
        F.when(
            previous_value > 0, relative_change(previous_value, F.col("value"))
        ).alias("change"),
    )
    regression_columns = ("change", "benchmark_return")
    return (
        with_benchmark_returns(daily_returns_df, prices, benchmarks)
        .groupBy(*backtest.keys, "benchmark")
        .agg(
            F.regr_count(*regression_columns).alias("days"),
            F.regr_slope(*regression_columns).alias("beta"),
            (F.regr_intercept(*regression_columns) * TRADING_DAYS_PER_YEAR).alias(
                "alpha"
            ),
        )
    )


def rolling_window_returns(
    backtest: Backtest,
    prices: DataFrame,
    window_months: int = 6,
    market_ticker: str = "SPY",
) -> DataFrame:
    """Compute portfolio and market returns over each window of ``window_months`` consecutive traded months."""
    portfolio_window = Window.partitionBy(*backtest.keys).orderBy("trade_month")
    rolling_df = backtest.months().select(
        *backtest.keys,
        F.col("trade_month").alias("start_month"),
        F.col("first_day").alias("start_date"),
        F.lead("last_day", window_months - 1).over(portfolio_window).alias("end_date"),
        (
            F.product("growth").over(portfolio_window.rowsBetween(0, window_months - 1))
            - 1
        ).alias("window_return"),
    )
    contiguous_df = rolling_df.filter(
        F.trunc("end_date", "month") == F.add_months("start_month", window_months - 1)
    )
    returns_df = with_benchmark_returns(contiguous_df, prices, [market_ticker])
    return returns_df.drop("benchmark").withColumnRenamed(
        "benchmark_return", "market_return"
    )


def return_attribution(backtest: Backtest) -> DataFrame:
    """Compute ``market_gain`` and ``gap_loss`` (capital lost to missing prices) per portfolio and ticker."""
    gain = F.col("shares") * (F.col("exit_price") - F.col("entry_price"))
    positions_by_ticker = backtest.positions().groupBy(*backtest.keys, "ticker")
    return positions_by_ticker.agg(
        F.count("*").cast("int").alias("months"),
        F.sum(F.coalesce(gain, F.lit(0.0))).alias("market_gain"),
        F.sum(F.when(gain.isNull(), F.col("amount")).otherwise(0.0)).alias("gap_loss"),
    )


def portfolio_turnover(
    allocations: DataFrame, portfolio_key: Sequence[str] = PORTFOLIO_KEY
) -> DataFrame:
    """Compute turnover by weight and the ``entered``, ``exited`` and ``kept`` ticker counts for each rebalance."""
    rebalance_index = F.col("step")
    weight = F.col("target_weight")
    ticker_window = Window.partitionBy(*portfolio_key, "ticker").orderBy(
        rebalance_index
    )
    portfolio_window = Window.partitionBy(*portfolio_key).orderBy(month_index())
    holdings_df = (
        aggregate_holdings(allocations, portfolio_key)
        .repartition(*portfolio_key)
        .withColumn("target_weight", target_weight(portfolio_key))
        .filter(weight.isNotNull())
        .withColumn("step", F.dense_rank().over(portfolio_window))
        .withColumns(
            {
                "before": F.when(
                    F.lag(rebalance_index).over(ticker_window) == rebalance_index - 1,
                    F.lag(weight).over(ticker_window),
                ),
                "leaving": ~F.lead(rebalance_index)
                .over(ticker_window)
                .eqNullSafe(rebalance_index + 1),
            }
        )
    )
    monthly_df = holdings_df.groupBy(*portfolio_key, "year", "month").agg(
        F.count_if(F.isnull("before")).cast("int").alias("entered"),
        F.count("before").cast("int").alias("kept"),
        F.count_if("leaving").cast("int").alias("leaving"),
        F.sum(F.abs(weight - F.coalesce("before", F.lit(0.0)))).alias("adjusted"),
        F.sum(F.when(F.col("leaving"), F.abs(weight)).otherwise(0.0)).alias(
            "leaving_weight"
        ),
    )
    return monthly_df.select(
        *portfolio_key,
        "year",
        "month",
        "entered",
        F.lag("leaving").over(portfolio_window).alias("exited"),
        "kept",
        F.round(
            (F.col("adjusted") + F.lag("leaving_weight").over(portfolio_window)) / 2, 10
        ).alias("turnover"),
    ).filter(F.col("exited").isNotNull())
