"""Sensitivity of the study's results to its parameters.

Each swept parameter is an extra key column, so all its values share one query plan and one pass over the text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerchorus import defaults
from tickerchorus.functions.arrays import array_sum
from tickerchorus.functions.numeric import normalize_negative_zero
from tickerchorus.operators import signals
from tickerchorus.operators.backtest import Backtest
from tickerchorus.operators.holdings import PORTFOLIO_KEY, filter_usable_allocations
from tickerchorus.operators.ranking import first_per_key
from tickerchorus.operators.weights import with_smoothed_weights
from tickerchorus.runtime import materialize

ALPHAS = (0, 0.5, 1, 2, 5, 10, 100)


def smoothing_sweep(
    picks_df: DataFrame, prices_df: DataFrame, alphas: Sequence[float] = ALPHAS
) -> DataFrame:
    """Compute the maximum weight and total return of the same picks for each smoothing factor ``alpha``."""
    weights_df, alpha = _build_smoothing_variants(picks_df, alphas)
    weighted_month_count = F.count_if(
        (F.col("rank") == 1) & F.col("weight").isNotNull()
    )
    return _summarize_portfolios(
        weights_df,
        prices_df,
        ["model", "subreddit", "setting"],
        alpha.alias("alpha"),
        weighted_month_count.cast("int").alias("months"),
        F.max("weight").alias("max_weight"),
    ).drop("setting")


def selection_sweep(
    sums_df: DataFrame,
    prices_df: DataFrame,
    min_mentions: Sequence[int] = (5, 10, 25),
    top_ks: Sequence[int] = (5, 15, 30),
) -> DataFrame:
    """Compute pick counts and total return for each combination of mention threshold and portfolio size."""
    candidates_df = (
        signals.filter_eligible_signals(sums_df, min(min_mentions))
        .withColumn("min_mentions", _explode_settings(min_mentions))
        .filter(signals.is_eligible(F.col("min_mentions")))
    )
    ranked_df = signals.select_top_signals(
        candidates_df, max(top_ks), ["model", "min_mentions"]
    )
    picks_df = ranked_df.withColumn("top_k", _explode_settings(top_ks)).filter(
        "rank <= top_k"
    )
    run_keys = ["model", "min_mentions", "top_k"]
    return _summarize_portfolios(
        _materialize_weights(with_smoothed_weights(picks_df, runs=run_keys), run_keys),
        prices_df,
        ["model", "subreddit", "min_mentions", "top_k"],
        F.count("*").alias("picks"),
        F.count_distinct("ticker").alias("tickers"),
    )


def ranking_rule_returns(signals_df: DataFrame, prices_df: DataFrame) -> DataFrame:
    """Compute total return when a single model's signals are ranked by mentions, by sentiment or by their product."""
    rules = {
        "product": signals.signal_score(),
        "mentions": F.col("mentions"),
        "sentiment": F.col("sentiment"),
    }
    rule_structs = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.round(score.cast("double"), 12).alias("rule_score"),
        )
        for rule, score in rules.items()
    ]
    run_keys = ["rule"]
    picks_df = signals.select_top_signals(
        signals_df.select("*", F.inline(F.array(*rule_structs))),
        runs=run_keys,
        score=F.col("rule_score"),
    )
    return _summarize_portfolios(
        _materialize_weights(with_smoothed_weights(picks_df, runs=run_keys), run_keys),
        prices_df,
        ["subreddit", "rule"],
        F.count("*").alias("picks"),
        F.max("weight").alias("max_weight"),
    )


def lookahead_bias(sums_df: DataFrame, prices_df: DataFrame) -> DataFrame:
    """Compare picks and returns under full-period and point-in-time eligibility.

    Materialize ``sums_df`` first, as it is read twice.
    """

    def get_candidates(point_in_time: bool) -> DataFrame:
        return signals.filter_eligible_signals(
            sums_df, point_in_time=point_in_time
        ).withColumn("timely", F.lit(point_in_time))

    run_keys = ["model", "timely"]
    is_point_in_time = F.col("timely")
    ranked_df = signals.select_top_signals(
        get_candidates(False).unionByName(get_candidates(True)), runs=run_keys
    )
    weights_df = _materialize_weights(
        with_smoothed_weights(ranked_df, runs=run_keys), run_keys
    )
    overlap_df = (
        weights_df.groupBy("model", *signals.SIGNAL_KEY)
        .agg(
            F.bool_or(~is_point_in_time).alias("hindsight"),
            F.bool_or(is_point_in_time).alias("timely"),
        )
        .groupBy(*PORTFOLIO_KEY)
        .agg(
            F.count_if("hindsight").alias("hindsight_picks"),
            F.count_if(is_point_in_time).alias("timely_picks"),
            F.count_if(F.col("hindsight") & is_point_in_time).alias("shared_picks"),
        )
    )
    returns_df = (
        Backtest(weights_df, prices_df, portfolio=[*PORTFOLIO_KEY, "timely"])
        .returns()
        .groupBy(*PORTFOLIO_KEY)
        .agg(
            F.max(F.when(~is_point_in_time, F.col("total_return"))).alias(
                "hindsight_return"
            ),
            F.max(F.when(is_point_in_time, F.col("total_return"))).alias(
                "timely_return"
            ),
        )
    )
    return overlap_df.join(returns_df, list(PORTFOLIO_KEY), "left")


def lag_sweep(
    allocations_df: DataFrame, prices_df: DataFrame, lags: Sequence[int] = (0, 1, 2, 3)
) -> DataFrame:
    """Backtest the same weights with each signal-to-trade delay in ``lags``, given in calendar months."""
    backtest = Backtest(allocations_df, prices_df, lag_months=list(lags))
    portfolios_df = (
        filter_usable_allocations(allocations_df)
        .select(*PORTFOLIO_KEY)
        .distinct()
        .withColumn("lag_months", _explode_settings(lags))
    )
    return portfolios_df.join(backtest.returns(), backtest.keys, "left").select(
        *backtest.keys,
        F.coalesce("months", F.lit(0)).alias("months"),
        "final_value",
        "total_return",
    )


def walk_forward_returns(
    picks_df: DataFrame,
    prices_df: DataFrame,
    alphas: Sequence[float] = ALPHAS,
    capital: float = defaults.INITIAL_CAPITAL,
) -> DataFrame:
    """Select each month's model and smoothing factor by highest growth to date, and compound the resulting returns.

    Ties are broken by preferring the default factor, then the larger factor, then the first model by name.
    If ``picks_df`` is point-in-time, the result has no look-ahead bias.
    """
    weights_df, alpha = _build_smoothing_variants(picks_df, alphas)
    monthly_df = Backtest(
        weights_df,
        prices_df,
        portfolio=[*PORTFOLIO_KEY, "setting"],
        capital=1,
        lag_months=1,
    ).months()
    past_growth = F.round("opening_capital", 8).alias("past_growth")
    candidates_df = monthly_df.select(
        "subreddit", "trade_month", "model", alpha.alias("alpha"), past_growth, "growth"
    )
    sort_order = [
        F.desc("past_growth"),
        F.col("alpha") != defaults.SMOOTHING,
        F.desc("alpha"),
        "model",
    ]
    selected_df = first_per_key(candidates_df, ["subreddit", "trade_month"], sort_order)
    cumulative_growth = F.product("growth").over(
        Window.partitionBy("subreddit").orderBy("trade_month")
    )
    return selected_df.withColumn(
        "closing_capital", normalize_negative_zero(capital * cumulative_growth)
    )


def trading_cost_sweep(
    allocations_df: DataFrame,
    prices_df: DataFrame,
    fees_bps: Sequence[int] = (0, 5, 10, 25, 50, 100),
    capital: float = defaults.INITIAL_CAPITAL,
) -> DataFrame:
    """Backtest each portfolio with a transaction cost of ``fee_bps`` basis points on the amount traded per rebalance.

    Turnover, as a multiple of the previous month's invested capital, is independent of the fee. It is computed
    once, so each fee only requires a fold over the portfolio's short array of months.
    """
    zero = F.lit(0.0)

    def collect_ticker_map(value: Column) -> Column:
        return F.map_from_entries(
            F.collect_list(F.struct("ticker", F.coalesce(value, zero)))
        )

    entry_weight = F.when(F.col("entry_price").isNotNull(), F.col("stake"))
    exit_value = F.col("stake") * (F.col("exit_price") / F.col("entry_price"))
    portfolio_window = Window.partitionBy(*PORTFOLIO_KEY).orderBy("trade_month")
    turnover_by_ticker = F.map_zip_with(
        "bought",
        "held",
        lambda _, new, old: F.abs(
            F.col("carried") * F.coalesce(new, zero) - F.coalesce(old, zero)
        ),
    )
    monthly_df = (
        Backtest(allocations_df, prices_df)
        .legs()
        .groupBy(*PORTFOLIO_KEY, "trade_month")
        .agg(
            collect_ticker_map(entry_weight).alias("bought"),
            collect_ticker_map(exit_value).alias("worth"),
        )
        .withColumn("growth", array_sum(F.map_values("worth")))
        .withColumn("carried", F.lag("growth", default=1.0).over(portfolio_window))
        .withColumn(
            "held", F.coalesce(F.lag("worth").over(portfolio_window), F.create_map())
        )
        .withColumn("moved", array_sum(F.map_values(turnover_by_ticker)))
        .select(
            *PORTFOLIO_KEY,
            F.struct("trade_month", "carried", "moved", "growth").alias("month"),
        )
    )
    fee_rate = F.col("fee_bps") / 10_000

    def rebalance(acc: Column, month: Column) -> Column:
        traded = F.abs(acc["invested"]) * month["moved"]
        invested = acc["invested"] * month["carried"] - traded * fee_rate
        return F.struct(
            invested.alias("invested"), (acc["traded"] + traded).alias("traded")
        )

    initial_state = F.struct(
        F.lit(float(capital)).alias("invested"), zero.alias("traded")
    )
    final_value = normalize_negative_zero(
        F.col("run.invested") * F.element_at("months", -1)["growth"]
    )
    return (
        monthly_df.groupBy(*PORTFOLIO_KEY)
        .agg(F.sort_array(F.collect_list("month")).alias("months"))
        .withColumn("fee_bps", _explode_settings(fees_bps))
        .withColumn("run", F.aggregate("months", initial_state, rebalance))
        .withColumns(
            {"fees": F.col("run.traded") * fee_rate, "final_value": final_value}
        )
        .select(*PORTFOLIO_KEY, "fee_bps", "run.traded", "fees", "final_value")
        .withColumn("total_return", F.round(F.col("final_value") / capital - 1, 10))
    )


def _build_smoothing_variants(
    picks_df: DataFrame, alphas: Sequence[float]
) -> tuple[DataFrame, Column]:
    """Return the weights for each smoothing factor, keyed by ``setting``, and a column that looks up the factor."""
    # Use the factor's index as the key, because Spark cannot reuse a partitioning on a floating-point key.
    factors = sorted({float(alpha) for alpha in alphas})
    run_keys = ["model", "setting"]
    alpha = F.lit(factors)[F.col("setting")]
    variants_df = picks_df.withColumn("setting", _explode_settings(range(len(factors))))
    return (
        _materialize_weights(
            with_smoothed_weights(variants_df, alpha, run_keys), run_keys
        ),
        alpha,
    )


def _explode_settings(settings: Sequence[float]) -> Column:
    return F.explode(F.lit(sorted(set(settings))))


def _materialize_weights(weights_df: DataFrame, run_keys: Sequence[str]) -> DataFrame:
    return materialize(
        weights_df.select(*run_keys, *signals.SIGNAL_KEY, "rank", "weight")
    )


def _summarize_portfolios(
    weights_df: DataFrame,
    prices_df: DataFrame,
    portfolio_keys: list[str],
    *agg_exprs: Column,
) -> DataFrame:
    """Aggregate each portfolio's weights and add its ``total_return``, which is null if it never traded."""
    returns_df = (
        Backtest(weights_df, prices_df, portfolio=portfolio_keys)
        .returns()
        .select(*portfolio_keys, "total_return")
    )
    return (
        weights_df.groupBy(*portfolio_keys)
        .agg(*agg_exprs)
        .join(returns_df, portfolio_keys, "left")
    )
