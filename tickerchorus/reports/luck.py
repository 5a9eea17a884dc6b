"""Randomization test of whether picks outperform other tickers mentioned in the same subreddit."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerchorus import defaults
from tickerchorus.functions.numeric import round_sum
from tickerchorus.operators.holdings import PORTFOLIO_KEY
from tickerchorus.operators.prices import next_month_growth
from tickerchorus.operators.signals import COMMUNITY_MONTH_KEY, SIGNAL_KEY

# A random portfolio that underperforms the picks by at most this amount counts as a tie.
TOLERANCE = 1e-8


def random_pick_test(
    sums_df: DataFrame,
    weights_df: DataFrame,
    prices_df: DataFrame,
    draws: int = 1000,
    seed: int = defaults.SAMPLE_SEED,
) -> DataFrame:
    """Compare each portfolio's return with ``draws`` simulated portfolios that assign its weights to random tickers.

    Each month's sampling pool is the tickers in ``sums_df`` with a next-month return. ``expected_return`` is exact,
    and ``p_value`` is the fraction of random portfolios that perform at least as well as the picks.
    """
    growth = F.col("growth")
    candidates_df = (
        sums_df.select(*SIGNAL_KEY)
        .distinct()
        .join(next_month_growth(prices_df), ["ticker", "year", "month"])
    )
    pools_df = candidates_df.groupBy(*COMMUNITY_MONTH_KEY).agg(
        F.sort_array(F.collect_list(growth)).alias("pool"),
        F.avg(growth).alias("expected"),
    )
    total_weight = F.sum("weight")
    monthly_df = (
        weights_df.filter(F.col("weight").isNotNull())
        .join(candidates_df, list(SIGNAL_KEY))
        .groupBy("model", *COMMUNITY_MONTH_KEY)
        .agg(
            F.sort_array(F.collect_list("weight")).alias("weights"),
            F.when(
                round_sum(total_weight) != 0,
                F.sum(F.col("weight") * growth) / total_weight,
            ).alias("picked"),
        )
        .filter(F.col("picked").isNotNull())
        .join(pools_df, list(COMMUNITY_MONTH_KEY))
    )
    portfolios_df = monthly_df.groupBy(*PORTFOLIO_KEY).agg(
        F.count("*").cast("int").alias("months"),
        F.round(F.product("picked") - 1, 10).alias("picked_return"),
        F.round(F.product("expected") - 1, 10).alias("expected_return"),
        F.sort_array(
            F.collect_list(F.struct("year", "month", "weights", "pool"))
        ).alias("history"),
    )
    simulation_input = F.struct(
        F.xxhash64(F.lit(seed), *PORTFOLIO_KEY).alias("seed"),
        "picked_return",
        "history",
    )
    return portfolios_df.withColumn(
        "p_value", _empirical_p_value(simulation_input, draws)
    ).drop("history")


def _empirical_p_value(simulation_input: Column, draws: int) -> Column:
    def compute_p_value(seed: int, picked_return: float, history: list[dict]) -> float:
        rng = np.random.default_rng(seed % 2**64)
        growth = np.ones(draws)
        for month in history:
            weights = np.array(month["weights"])
            pool = np.array(month["pool"])
            # Sample without replacement: draw indices into the remaining tickers, then remap them to the full pool.
            indices = rng.integers(
                len(pool) - np.arange(len(weights))[:, None], size=(len(weights), draws)
            )
            for i in reversed(range(len(weights))):
                indices[i + 1 :] += indices[i + 1 :] >= indices[i]
            growth *= weights @ pool[indices] / weights.sum()
        return np.mean(growth - 1 >= picked_return - TOLERANCE)

    def compute_batch_p_values(batch: pa.Array) -> pa.Array:
        return pa.array([compute_p_value(**row.as_py()) for row in batch], pa.float64())

    return F.arrow_udf(compute_batch_p_values, "double")(simulation_input)
