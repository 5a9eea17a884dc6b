"""Incrementally refresh stored equity curves as closing prices are added or restated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerchorus import defaults
from tickerchorus.operators.backtest import Backtest
from tickerchorus.operators.holdings import PORTFOLIO_KEY
from tickerchorus.operators.merges import PRICE_KEY
from tickerchorus.runtime import materialize
from tickerchorus.sources import schemas
from tickerchorus.sources.keyed_table import KeyedTable

CURVE_KEY = [*PORTFOLIO_KEY, "date"]


def curve_table(spark: SparkSession, base_path: str) -> KeyedTable:
    """Return the table of daily portfolio values maintained by :func:`refresh_curves`."""
    return KeyedTable(spark, f"{base_path}/curves", schemas.CURVES, CURVE_KEY)


def refresh_curves(
    allocations: DataFrame,
    prices: KeyedTable,
    curves: KeyedTable,
    also_priced: DataFrame | None = None,
    capital: float = defaults.INITIAL_CAPITAL,
) -> None:
    """Refresh the equity curves from the price table, assuming ``allocations`` has not changed.

    The first call runs a full backtest. Later calls recompute each portfolio only from its first affected trade
    month, starting with the last stored value before it. The curve table's version matches the price table version
    it was computed from. ``also_priced`` lists tickers that count as priced even without a usable close.
    """
    processed_version = curves.version()
    latest_version = prices.version()
    if latest_version is None or processed_version == latest_version:
        return

    def read_closes(version: int) -> DataFrame:
        df = prices.read(version).select(schemas.PRICES.names)
        return (
            df
            if also_priced is None
            else df.unionByName(also_priced.select("ticker"), allowMissingColumns=True)
        )

    backtest = Backtest(allocations, read_closes(latest_version), capital=capital)
    if processed_version is None:
        curves.create(backtest.curves(), latest_version)
        return
    existing_df = curves.read()
    portfolio_key = list(PORTFOLIO_KEY)
    affected_df = materialize(
        _find_first_affected_month(
            backtest.trades(),
            read_closes(processed_version),
            prices.changes(processed_version, latest_version),
        )
    )
    unaffected_df = existing_df.join(affected_df, portfolio_key).filter("date < since")
    opening_values_df = unaffected_df.groupBy(portfolio_key).agg(
        F.max_by("value", "date").alias("carried")
    )
    recomputed_df = backtest.resumed_curves(
        affected_df.join(opening_values_df, portfolio_key, "left").fillna(
            {"carried": capital}
        )
    )
    curves.upsert(
        recomputed_df.join(existing_df, schemas.CURVES.names, "left_anti"),
        latest_version,
    )


def _find_first_affected_month(
    trades_df: DataFrame, previous_prices_df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    """Return the earliest trade month (``since``) that the price changes can affect, per affected portfolio.

    A restated close matters if its ticker is traded that month. A new close may also add a date to the calendar
    of any portfolio that ever holds the ticker, and a ticker's first close changes the weights wherever it is held.
    """
    month = F.trunc("date", "month")
    joined_df = changes_df.join(
        previous_prices_df.withColumnRenamed("close", "old"), PRICE_KEY, "left"
    )
    changed_tickers_df = (
        joined_df.filter(~F.col("close").eqNullSafe(F.col("old")))
        .groupBy("ticker")
        .agg(
            F.collect_set(month).alias("changed"),
            F.min(F.when(F.isnull("old"), month)).alias("first_added"),
        )
        .join(
            previous_prices_df.select("ticker", F.lit(True).alias("known")).distinct(),
            "ticker",
            "left",
        )
    )
    revalued_month = F.when(
        F.isnull("known") | F.array_contains("changed", F.col("trade_month")),
        F.col("trade_month"),
    )
    first_affected_month = F.min(F.least(revalued_month, "first_added")).alias("since")
    return (
        trades_df.join(changed_tickers_df, "ticker")
        .groupBy(*PORTFOLIO_KEY)
        .agg(first_affected_month)
        .filter("since is not null")
    )
