"""Backtest any number of monthly rebalanced portfolios in a single query plan.

A month's value is proportional to its opening capital. Each month is therefore valued independently
with unit capital, then scaled by the cumulative product of monthly growth. This avoids looping over
months or portfolios.

Weights are aggregated per ticker, which limits each portfolio to months x tickers rows, and then
partitioned by portfolio once. Spark broadcasts the prices if their measured size is small enough; all
downstream windows and aggregations then reuse that partitioning, and the daily rows are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickerchorus import defaults
from tickerchorus.functions.dates import month_index, month_start
from tickerchorus.functions.numeric import (
    relative_change,
    safe_divide,
    normalize_negative_zero,
)
from tickerchorus.operators import holdings, prices
from tickerchorus.runtime import partition_by

MissingPrices = Literal["zero", "renormalize"]


class Backtest:
    """Buy each month's allocations on the first trading day of a later month and sell on its last.

    ``allocations`` has the ``portfolio`` columns plus ``year``, ``month``, ``ticker`` and ``weight``.
    A portfolio's trading calendar includes every date with a close for any ticker it ever holds.
    Shares are fractional, there are no transaction costs, and returns between one month's last close
    and the next month's first are excluded.

    ``lag_months=None`` trades each month's weights in the portfolio's next signal month, and the final
    weights one calendar month later. An integer sets a fixed lag in calendar months. A sequence
    backtests each lag independently and adds ``lag_months`` to the keys.

    With ``missing="zero"``, a holding is valued at zero on days without a close, and its allocation is
    lost if it has no entry price. ``"renormalize"`` invests only in tradable holdings and forward-fills closes.
    """

    def __init__(
        self,
        allocations: DataFrame,
        closes: DataFrame,
        *,
        portfolio: Sequence[str] = holdings.PORTFOLIO_KEY,
        capital: float = defaults.INITIAL_CAPITAL,
        lag_months: int | Sequence[int] | None = None,
        missing: MissingPrices = "zero",
    ):
        if missing not in ("zero", "renormalize"):
            raise ValueError(
                f"missing must be 'zero' or 'renormalize', not {missing!r}."
            )
        self._allocations = allocations
        self._prices = closes
        self._portfolio = list(portfolio)
        self._capital = float(capital)
        self._lag_months = lag_months
        self._fill_gaps = missing == "renormalize"
        self.keys = (
            [*portfolio, "lag_months"]
            if isinstance(lag_months, Sequence)
            else list(portfolio)
        )

    def schedule(self) -> DataFrame:
        """Return each signal month's ``trade_month`` with its first and last trading day and trading day count."""
        months = (
            holdings.filter_usable_allocations(self._allocations)
            .select(*self._portfolio, "year", "month")
            .distinct()
        )
        return self._scheduled(months).select(
            *self.keys,
            "year",
            "month",
            "trade_month",
            "first_day",
            "last_day",
            F.size("days").alias("trading_days"),
        )

    def months(self) -> DataFrame:
        """Return ``opening_capital``, ``first_value``, ``growth`` and ``closing_capital`` for each traded month."""
        opening_capital = F.col("opening_capital")
        by_month = self.legs().groupBy(
            *self.keys, "trade_month", "first_day", "last_day"
        )
        return (
            by_month.agg(
                self._worth("entry_price").alias("invested"),
                self._worth("exit_price").alias("growth"),
            )
            .withColumn("opening_capital", self._opening_capital(F.col("growth")))
            .withColumns(
                {
                    "first_value": normalize_negative_zero(
                        opening_capital * F.col("invested")
                    ),
                    "closing_capital": normalize_negative_zero(
                        opening_capital * F.col("growth")
                    ),
                }
            )
            .drop("invested")
        )

    def returns(self) -> DataFrame:
        """Return the date range, ``months``, ``final_value`` and ``total_return`` of each portfolio that traded."""
        final_value = F.max_by("closing_capital", "trade_month")
        return (
            self.months()
            .groupBy(*self.keys)
            .agg(
                F.min("first_day").alias("start_date"),
                F.max("last_day").alias("end_date"),
                F.count("*").cast("int").alias("months"),
                final_value.alias("final_value"),
                relative_change(
                    F.min_by("first_value", "trade_month"), final_value
                ).alias("total_return"),
            )
        )

    def positions(self) -> DataFrame:
        """Return one row per position with the ``amount`` invested, ``shares`` bought, and entry and exit prices."""
        month_window = Window.partitionBy(*self.keys, "trade_month")
        is_first_ticker = F.col("ticker") == F.min("ticker").over(month_window)
        return (
            self.legs()
            .withColumn(
                "growth",
                F.when(is_first_ticker, self._worth("exit_price", over=month_window)),
            )
            .withColumn(
                "amount",
                normalize_negative_zero(
                    self._opening_capital(F.col("growth")) * F.col("stake")
                ),
            )
            .filter(F.col("stake").isNotNull())
            .withColumns(
                {
                    "entry_date": F.col("first_day"),
                    "shares": F.col("amount") / F.col("entry_price"),
                }
            )
            .select(
                *self.keys,
                "trade_month",
                "ticker",
                "entry_date",
                "amount",
                "entry_price",
                "shares",
                "exit_price",
            )
        )

    def curves(self) -> DataFrame:
        """Return equity curves, with one ``value`` per portfolio and trading ``date``."""
        return self._valued(self.legs())

    def resumed_curves(self, resume_points: DataFrame) -> DataFrame:
        """Return equity curves for ``resume_points``, starting at trade month ``since`` with ``carried`` capital."""
        legs = (
            self.legs()
            .join(resume_points, self.keys)
            .filter(F.col("trade_month") >= F.col("since"))
        )
        rescaled = normalize_negative_zero(
            F.col("value") * (F.col("carried") / self._capital)
        )
        return self._valued(legs, "carried").select(
            *self.keys, "date", rescaled.alias("value")
        )

    def trades(self) -> DataFrame:
        """Return each portfolio's tickers by ``trade_month``, regardless of weights and prices."""
        holdings_df = holdings.aggregate_holdings(self._allocations, self._portfolio)
        return self._with_trade_month(holdings_df).select(
            *self.keys, "trade_month", "ticker"
        )

    def legs(self) -> DataFrame:
        """Return each traded month's holdings with their fraction of capital (``stake``) and ``closes``.

        Untradable holdings are retained so that months with no positions still have rows.
        """
        holdings_df = partition_by(
            holdings.aggregate_holdings(self._allocations, self._portfolio),
            *self._portfolio,
        )
        traded = self._scheduled(
            holdings.normalize(holdings_df, self._prices, self._portfolio)
        ).filter(F.size("days") > 0)
        monthly_closes = self._market
        if self._fill_gaps:
            monthly_closes = monthly_closes.withColumn(
                "filled", prices.forward_fill(F.col("closes"))
            )
        legs = traded.join(
            monthly_closes, ["ticker", "trade_month"], "left"
        ).withColumns(
            {
                "entry_price": F.element_at("closes", F.dayofmonth("first_day")),
                "stake": F.col("traded_weight"),
            }
        )
        if self._fill_gaps:
            tradable_weight = F.when(
                F.col("stake").isNotNull() & F.col("entry_price").isNotNull(),
                F.col("weight"),
            )
            stake = safe_divide(
                tradable_weight,
                F.sum(tradable_weight).over(holdings.signal_month_window(self.keys)),
            )
            legs = legs.withColumns({"stake": stake, "closes": F.col("filled")})
        return legs.withColumn(
            "exit_price", F.element_at("closes", F.dayofmonth("last_day"))
        )

    def _valued(self, legs: DataFrame, *extra_cols: str) -> DataFrame:
        daily = (
            legs.withColumn("day", F.explode("days"))
            .withColumn("close", F.element_at("closes", F.col("day")))
            .groupBy(*self.keys, *extra_cols, "trade_month", "last_day", "day")
            .agg(self._worth("close").alias("growth"))
            .withColumn(
                "date", prices.date_in_month(F.col("trade_month"), F.col("day"))
            )
        )
        capital = self._opening_capital(
            F.when(F.col("date") == F.col("last_day"), F.col("growth"))
        )
        return daily.select(
            *self.keys,
            *extra_cols,
            "date",
            normalize_negative_zero(capital * F.col("growth")).alias("value"),
        )

    @cached_property
    def _market(self) -> DataFrame:
        """Monthly ``closes`` arrays, filtered to the tickers and date range traded across all portfolios.

        This aggregate is shared by the trading calendars and the valuation.
        """
        allocations = holdings.filter_usable_allocations(self._allocations)
        lags = (
            self._lag_months
            if isinstance(self._lag_months, Sequence)
            else [self._lag_months]
        )
        lags = [1 if lag is None else lag for lag in lags]
        first_month = F.min(month_start())
        last_month = F.max(month_start())
        date_range = allocations.agg(
            F.add_months(first_month, min(lags)),
            F.last_day(F.add_months(last_month, max(lags))),
        )
        in_range = prices.filter_date_range(self._prices, date_range)
        monthly_closes = prices.closes_by_month(
            in_range.join(
                allocations.select("ticker").distinct(), "ticker", "left_semi"
            )
        )
        # Catalyst would infer this null filter for only one of the two consumers, and compute the aggregate twice.
        return monthly_closes.filter(F.col("trade_month").isNotNull())

    def _scheduled(self, signals: DataFrame) -> DataFrame:
        """Add ``trade_month``, its trading ``days`` as days of the month, ``first_day`` and ``last_day``."""
        trade_month = F.col("trade_month")
        return (
            self._with_trade_month(signals)
            .join(self._calendars(), self._portfolio, "left")
            .withColumn("days", F.coalesce(F.col("calendar")[trade_month], F.array()))
            .withColumns(
                {
                    "first_day": prices.date_in_month(trade_month, F.array_min("days")),
                    "last_day": prices.date_in_month(trade_month, F.array_max("days")),
                }
            )
            .drop("calendar")
        )

    def _with_trade_month(self, signals: DataFrame) -> DataFrame:
        if isinstance(self._lag_months, Sequence):
            lagged = signals.withColumn(
                "lag_months", F.explode(F.lit(sorted(set(self._lag_months))))
            )
            return lagged.withColumn(
                "trade_month", F.add_months(month_start(), F.col("lag_months"))
            )
        if self._lag_months is not None:
            return signals.withColumn(
                "trade_month", F.add_months(month_start(), self._lag_months)
            )
        # Sort descending: an unbounded preceding frame is linear in Spark, but unbounded following is quadratic.
        newest_first = Window.partitionBy(*self._portfolio).orderBy(
            month_index().desc()
        )
        next_signal = F.min(month_start()).over(
            newest_first.rangeBetween(Window.unboundedPreceding, -1)
        )
        return signals.withColumn(
            "trade_month", F.coalesce(next_signal, F.add_months(month_start(), 1))
        )

    def _calendars(self) -> DataFrame:
        """Return one row per portfolio with a ``calendar`` mapping each month with prices to its trading days."""
        tickers = (
            holdings.filter_usable_allocations(self._allocations)
            .select(*self._portfolio, "ticker")
            .distinct()
        )
        day_bitmasks = self._market.withColumn(
            "day_bits", prices.closes_to_day_bits(F.col("closes"))
        ).drop("closes")
        calendar_entry = F.when(
            F.col("trade_month").isNotNull(), F.struct("trade_month", "days")
        )
        return (
            partition_by(tickers, *self._portfolio)
            .join(day_bitmasks, "ticker", "left")
            .groupBy(*self._portfolio, "trade_month")
            .agg(F.bit_or("day_bits").alias("day_bits"))
            .withColumn("days", prices.day_bits_to_days(F.col("day_bits")))
            .groupBy(*self._portfolio)
            .agg(F.map_from_entries(F.collect_list(calendar_entry)).alias("calendar"))
        )

    def _worth(self, price_col: str, over: WindowSpec | None = None) -> Column:
        """Value a month's unit capital at ``price_col``. Uninvested capital is lost, or held as cash if renormalizing."""
        total = F.sum(F.col("stake") * (F.col(price_col) / F.col("entry_price")))
        return F.coalesce(
            total if over is None else total.over(over),
            F.lit(1.0 if self._fill_gaps else 0.0),
        )

    def _opening_capital(self, growth: Column) -> Column:
        """Compound the initial capital over all prior months. ``growth`` must be non-null on exactly one row per month."""
        oldest_first = Window.partitionBy(*self.keys).orderBy(
            F.unix_date("trade_month")
        )
        compounded = F.product(growth).over(
            oldest_first.rangeBetween(Window.unboundedPreceding, -1)
        )
        return normalize_negative_zero(
            F.coalesce(compounded, F.lit(1.0)) * self._capital
        )
