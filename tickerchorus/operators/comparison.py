"""Align portfolio curves with each other and with market benchmarks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerchorus import defaults
from tickerchorus.functions.numeric import relative_change, normalize_negative_zero
from tickerchorus.operators.backtest import Backtest
from tickerchorus.operators.comments import filter_communities
from tickerchorus.operators.holdings import get_price_requirements
from tickerchorus.operators.prices import get_usable_closes, filter_date_range
from tickerchorus.runtime import materialize


def align_curves(
    curves: DataFrame, communities: Sequence[str] = defaults.COMMUNITIES
) -> DataFrame:
    """Pivot to one row per model and date with a column per community. Gaps are not forward-filled."""
    by_date = filter_communities(curves, communities).groupBy("model", "date")
    return by_date.agg(
        *(
            F.max(F.when(F.col("subreddit") == name, F.col("value"))).alias(name)
            for name in communities
        )
    )


def compare_to_benchmarks(
    curves: DataFrame,
    prices: DataFrame,
    benchmarks: Sequence[str] = defaults.BENCHMARKS,
) -> DataFrame:
    """Build performance chart data, with one row per model, series and date in the model's calendar.

    ``level`` is the portfolio's value or the benchmark's close on exactly that date, and ``rebased``
    divides it by the level on the model's first date. Each series is aggregated into one row, whose size
    is bounded by the number of trading days, so a model with many portfolios does not cause partition skew.
    """
    portfolios = materialize(
        curves.groupBy("model", F.col("subreddit").alias("series")).agg(
            _collect_levels("value")
        )
    )
    calendars = (
        portfolios.select("model", F.explode(F.map_keys("levels")).alias("date"))
        .groupBy("model")
        .agg(F.collect_set("date").alias("dates"))
    )
    benchmark_levels = (
        get_usable_closes(prices, benchmarks)
        .groupBy(F.col("ticker").alias("series"))
        .agg(_collect_levels("close"))
    )
    benchmark_series = calendars.withColumn("series", _explode_names(benchmarks)).join(
        benchmark_levels, "series", "left"
    )
    return _align_to_model_dates(
        portfolios.join(calendars, "model", "left"), "portfolio"
    ).unionByName(_align_to_model_dates(benchmark_series, "benchmark"))


def with_benchmark_returns(
    spans: DataFrame, prices: DataFrame, benchmarks: Sequence[str]
) -> DataFrame:
    """Repeat each row per ``benchmark`` and add its ``benchmark_return`` from ``start_date`` to ``end_date``."""
    closes = get_usable_closes(prices, benchmarks)
    df = spans.withColumn("benchmark", _explode_names(benchmarks))
    for bound in ("start", "end"):
        df = df.join(
            closes.toDF("benchmark", f"{bound}_date", f"{bound}_close"),
            ["benchmark", f"{bound}_date"],
            "left",
        )
    benchmark_return = relative_change(F.col("start_close"), F.col("end_close"))
    return df.select(
        *spans.columns, "benchmark", benchmark_return.alias("benchmark_return")
    )


def get_required_closes(
    allocations: DataFrame,
    prices: DataFrame,
    benchmarks: Sequence[str] = defaults.BENCHMARKS,
) -> DataFrame:
    """Return only the closes required to compare these allocations with the benchmarks.

    ``portfolios`` counts the portfolios that hold the ticker and whose window includes the date. ``benchmark`` flags
    benchmark closes within any model's date range. Identical requirements are aggregated before the price join.
    """
    by_window = get_price_requirements(allocations).groupBy(
        "ticker", "window_start", "window_end"
    )
    by_model = Backtest(allocations, prices).schedule().groupBy("model")
    spans = by_model.agg(
        F.min("first_day").alias("window_start"), F.max("last_day").alias("window_end")
    )
    benchmark_windows = (
        spans.drop("model")
        .distinct()
        .select("*", _explode_names(benchmarks).alias("ticker"))
    )
    requirements = materialize(
        by_window.count().unionByName(benchmark_windows, allowMissingColumns=True)
    )
    prices_in_range = filter_date_range(
        prices, requirements.agg(F.min("window_start"), F.max("window_end"))
    )
    closes = get_usable_closes(
        prices_in_range.join(requirements, "ticker", "left_semi")
    )
    return (
        closes.join(requirements, "ticker")
        .filter(F.col("date").between(F.col("window_start"), F.col("window_end")))
        .groupBy("date", "ticker", "close")
        .agg(
            F.coalesce(F.sum("count"), F.lit(0)).alias("portfolios"),
            F.bool_or(F.isnull("count")).alias("benchmark"),
        )
    )


def _explode_names(names: Sequence[str]) -> Column:
    return F.explode(F.lit(sorted(set(names))).cast("array<string>"))


def _collect_levels(column: str) -> Column:
    return F.map_from_entries(F.collect_list(F.struct("date", column))).alias("levels")


def _align_to_model_dates(series: DataFrame, kind: str) -> DataFrame:
    levels = F.coalesce("levels", F.create_map().cast("map<date,double>"))
    points = F.map_zip_with(
        F.map_from_arrays("dates", "dates"),
        levels,
        lambda _, date, level: F.struct(date.alias("date"), level.alias("level")),
    )
    return (
        series.withColumn("base", levels[F.array_min("dates")])
        .select(
            "model",
            F.lit(kind).alias("kind"),
            "series",
            F.inline(F.map_values(points)),
            "base",
        )
        .filter(F.col("date").isNotNull())
        .withColumn("rebased", normalize_negative_zero(F.try_divide("level", "base")))
        .drop("base")
    )
