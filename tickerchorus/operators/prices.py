"""Clean price tables and reshape them for valuation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tickerchorus.functions.numeric import is_finite

MAX_DAYS_IN_MONTH = 31


def has_usable_close() -> Column:
    """Return whether ``close`` is finite and positive. The result is never null."""
    close = F.col("close")
    return close.isNotNull() & (close > 0) & is_finite(close)


def get_usable_closes(
    prices: DataFrame, tickers: Sequence[str] | None = None
) -> DataFrame:
    """Return one usable close per ticker and date, keeping the highest if duplicates conflict."""
    if tickers is not None:
        prices = prices.filter(F.col("ticker").isin(list(tickers)))
    usable_prices = prices.filter(has_usable_close() & F.col("date").isNotNull())
    return usable_prices.groupBy("ticker", "date").agg(F.max("close").alias("close"))


def filter_date_range(prices: DataFrame, date_range: DataFrame) -> DataFrame:
    """Filter prices to the inclusive start and end dates in the single-row ``date_range``.

    The bounds are collected as literals to enable predicate pushdown.
    """
    # Use epoch days because dates before the year 1583 do not round-trip through Python.
    bounds = (
        date_range.toDF("first", "last")
        .select(F.unix_date("first"), F.unix_date("last"))
        .first()
    )
    return prices.filter(
        F.col("date").between(*(F.date_from_unix_date(F.lit(day)) for day in bounds))
    )


def closes_by_month(prices: DataFrame) -> DataFrame:
    """Return one row per ticker and ``trade_month`` with ``closes``, an array with one element per day.

    A position can then equi-join to a single row for the whole month instead of one row per day.
    """
    daily_closes_sql = ", ".join(
        f"max(if(day = {day}, close, null))" for day in range(1, MAX_DAYS_IN_MONTH + 1)
    )
    return _group_by_ticker_month(prices).agg(
        F.expr(f"array({daily_closes_sql})").alias("closes")
    )


def priced_days_by_month(prices: DataFrame) -> DataFrame:
    """Return a ``day_bits`` bitmask per ticker and ``trade_month``, with bit d set if day d has a close.

    The trading calendar for any set of tickers is the ``bit_or`` of their bitmasks.
    """
    return _group_by_ticker_month(prices).agg(
        F.bit_or(F.expr("shiftleft(1L, day)")).alias("day_bits")
    )


def closes_to_day_bits(closes: Column) -> Column:
    """Convert a monthly array of closes to its ``day_bits`` bitmask."""
    bits = F.transform(
        closes,
        lambda close, index: F.when(
            close.isNotNull(), F.pow(2, index + 1).cast("long")
        ),
    )
    return F.aggregate(
        F.array_compact(bits), F.lit(0).cast("long"), lambda acc, bit: acc + bit
    )


def day_bits_to_days(day_bits: Column) -> Column:
    """Return the days of the month whose bit is set, in ascending order."""
    return F.filter(
        F.sequence(F.lit(1), F.lit(MAX_DAYS_IN_MONTH)),
        lambda day: F.getbit(day_bits, day) == 1,
    )


def date_in_month(month_start: Column, day: Column) -> Column:
    """Return the date of ``day`` in the month beginning on ``month_start``."""
    return F.date_add(month_start, day - 1)


def forward_fill(closes: Column) -> Column:
    """Forward-fill nulls in a monthly array of closes."""
    return F.transform(
        closes,
        lambda _, index: F.try_element_at(
            F.array_compact(F.slice(closes, 1, index + 1)), F.lit(-1)
        ),
    )


def next_month_growth(prices: DataFrame) -> DataFrame:
    """Compute the ratio of the next month's last close to its first, per ticker, ``year`` and ``month``.

    The row is omitted if the next month has fewer than two closes.
    """
    previous_month = F.add_months("date", -1)
    return (
        get_usable_closes(prices)
        .groupBy(
            "ticker",
            F.year(previous_month).alias("year"),
            F.month(previous_month).alias("month"),
        )
        .agg(
            (F.max_by("close", "date") / F.min_by("close", "date")).alias("growth"),
            F.count("*").alias("days"),
        )
        .filter(F.col("days") >= 2)
        .drop("days")
    )


def compute_forward_trade_prices(
    prices: DataFrame, holding_days: int = 5, max_wait_days: int = 7
) -> DataFrame:
    """Compute entry and exit prices per ticker for a trade signalled on each calendar ``date``.

    The trade enters at the next close, at most ``max_wait_days`` later, and exits ``holding_days`` closes
    after that. Exploding each entry into its few signal dates makes the lookup an equi-join.
    """
    ticker_window = Window.partitionBy("ticker").orderBy("date")
    trades = get_usable_closes(prices).select(
        "ticker",
        F.greatest(
            F.lag("date").over(ticker_window), F.date_sub("date", max_wait_days)
        ).alias("earliest"),
        F.date_sub("date", 1).alias("latest"),
        F.col("close").alias("entry_price"),
        F.lead("close", holding_days).over(ticker_window).alias("exit_price"),
    )
    return trades.filter(F.col("exit_price").isNotNull()).select(
        "ticker",
        F.explode(F.sequence("earliest", "latest")).alias("date"),
        "entry_price",
        "exit_price",
    )


def explode_quotes(downloads: DataFrame) -> DataFrame:
    """Explode downloads to one row per quote, with a ``reason`` if it is unusable. Supports streaming DataFrames."""
    quotes = downloads.select("download_id", "fetched_at", "date", F.inline("quotes"))
    reason = F.when(F.col("ticker").isNull(), "no ticker").when(
        ~has_usable_close(), "unusable close"
    )
    return quotes.withColumns({"ticker": F.upper("ticker"), "reason": reason})


def get_usable_quotes(downloads: DataFrame) -> DataFrame:
    """Return the quotes that have a ticker and a usable close."""
    return explode_quotes(downloads).filter(F.col("reason").isNull()).drop("reason")


def get_rejected_quotes(downloads: DataFrame) -> DataFrame:
    """Return the quotes that :func:`get_usable_quotes` filters out."""
    return explode_quotes(downloads).filter(F.col("reason").isNotNull())


def _group_by_ticker_month(prices: DataFrame) -> GroupedData:
    usable_prices = prices.filter(has_usable_close() & F.col("date").isNotNull())
    return usable_prices.withColumn("day", F.dayofmonth("date")).groupBy(
        "ticker", F.trunc("date", "month").alias("trade_month")
    )
