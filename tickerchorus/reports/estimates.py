"""Approximate aggregates from sketches and samples, with measures of sampling error."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerchorus import defaults
from tickerchorus.functions.dates import Month, in_period
from tickerchorus.functions.numeric import fixed_point_sum
from tickerchorus.operators import signals
from tickerchorus.operators.comments import has_known_author, in_keyed_sample
from tickerchorus.operators.symbols import explode_mentions

# 2**13 HyperLogLog registers give a standard error of about 1.2% in at most 8 kB.
SKETCH_BITS = 13
# The rank error of a quantile is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 2000


def build_author_sketches(ticker_comments_df: DataFrame) -> DataFrame:
    """Build a mergeable HLL ``sketch`` of known authors and count their exact ``mentions``, per ticker and month."""
    # Hash author names because Spark's HLL sketch ignores empty strings.
    hashed_df = ticker_comments_df.filter(has_known_author()).withColumn(
        "author", F.xxhash64("author")
    )
    by_month = explode_mentions(hashed_df).groupBy("ticker", "year", "month")
    return by_month.agg(
        F.count("*").alias("mentions"),
        F.hll_sketch_agg("author", SKETCH_BITS).alias("sketch"),
    )


def estimate_reach_between(
    sketches_df: DataFrame, start_month: Month, end_month: Month
) -> DataFrame:
    """Estimate each ticker's distinct ``authors`` over a range of months without rescanning the comments."""
    return (
        sketches_df.filter(in_period(start_month, end_month))
        .groupBy("ticker")
        .agg(*_reach_aggregates())
    )


def estimate_reach_by_period(sketches_df: DataFrame) -> DataFrame:
    """Estimate each ticker's distinct ``authors`` per month and overall (``period`` = 'all')."""
    periods = F.array(F.format_string("%04d-%02d", "year", "month"), F.lit("all"))
    return (
        sketches_df.withColumn("period", F.explode(periods))
        .groupBy("ticker", "period")
        .agg(*_reach_aggregates())
    )


def _reach_aggregates() -> list[Column]:
    return [
        F.sum("mentions").alias("mentions"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("authors"),
    ]


def score_quantiles(
    scored_df: DataFrame,
    score_cols: Mapping[str, str],
    percentiles: Sequence[int] = (10, 50, 90),
) -> DataFrame:
    """Compute approximate quantiles of mention scores per model and ticker, as columns such as ``p50``."""
    fractions = [percentile / 100 for percentile in percentiles]
    model_structs = [
        F.struct(
            F.lit(model).alias("model"),
            F.percentile_approx(score_col, fractions, QUANTILE_ACCURACY).alias(
                "values"
            ),
        )
        for model, score_col in score_cols.items()
    ]
    quantile_cols = [
        F.col("values")[index].alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    ]
    return (
        explode_mentions(scored_df)
        .groupBy("ticker")
        .agg(F.count("*").alias("mentions"), F.array(*model_structs).alias("models"))
        .select("ticker", "mentions", F.inline("models"))
        .select("model", "ticker", "mentions", *quantile_cols)
    )


def estimate_totals_from_sample(
    scored_sample_df: DataFrame, score: str, fraction: float = defaults.SAMPLE_FRACTION
) -> DataFrame:
    """Estimate each ticker's mention count and sentiment sum in the full archive from a Bernoulli sample."""
    sample_count = F.count("*")
    return (
        explode_mentions(scored_sample_df)
        .groupBy("ticker")
        .agg(
            sample_count.alias("sampled"),
            (sample_count / fraction).alias("estimated_mentions"),
            (F.sqrt(sample_count * (1 - fraction)) / fraction).alias("standard_error"),
            (fixed_point_sum(F.col(score)).cast("double") / fraction).alias(
                "estimated_sentiment"
            ),
        )
    )


def pick_stability(
    scored_df: DataFrame,
    score: str,
    seeds: Sequence[int] = range(1, 21),
    fraction: float = defaults.SAMPLE_FRACTION,
) -> DataFrame:
    """Report each ticker's pick count and rank range when the study is rerun on each seed's keyed sample.

    Comments are scored once, then replicated for each seed that samples them and for a null seed,
    which represents the full dataset and produces ``full_rank``.
    """
    run_seeds = F.array_append(F.lit(sorted(set(seeds))), F.lit(None).cast("int"))
    seed = F.col("seed")
    samples_df = scored_df.withColumn("seed", F.explode(run_seeds)).filter(
        seed.isNull() | in_keyed_sample(seed, fraction)
    )
    sums_df = signals.aggregate_monthly_sums(samples_df, {score: score}, by=["seed"])
    picks_df = signals.select_top_signals(
        signals.filter_eligible_signals(sums_df, runs=["seed"]), runs=["seed"]
    )
    sample_rank = F.when(seed.isNotNull(), F.col("rank"))
    return picks_df.groupBy(*signals.SIGNAL_KEY).agg(
        F.max(F.when(seed.isNull(), F.col("rank"))).alias("full_rank"),
        F.count(sample_rank).cast("int").alias("times_picked"),
        F.min(sample_rank).alias("best_rank"),
        F.max(sample_rank).alias("worst_rank"),
    )
