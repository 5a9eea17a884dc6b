"""Ticker mention trends and the subreddits, authors and duplicate comments that drive them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerchorus import defaults
from tickerchorus.functions.dates import month_index, utc_date
from tickerchorus.functions.numeric import fixed_point_sum, round_sum
from tickerchorus.operators.comments import has_known_author
from tickerchorus.operators.ranking import top_per_group
from tickerchorus.operators.signals import (
    COMMUNITY_MONTH_KEY,
    SIGNAL_KEY,
    compute_ticker_totals,
)
from tickerchorus.operators.symbols import explode_mentions


def trending_tickers(sums_df: DataFrame, top_k: int = defaults.TOP_K) -> DataFrame:
    """Return each month's top tickers by month-over-month ``gain`` in mentions, given a single model's sums."""
    previous_month_window = (
        Window.partitionBy("ticker").orderBy(month_index()).rangeBetween(-1, -1)
    )
    trending_df = (
        sums_df.groupBy("year", "month", "ticker")
        .agg(
            F.sum("mentions").alias("mentions"),
            F.count("*").alias("communities"),
            F.try_divide(round_sum(F.sum("score_sum")), F.sum("scored")).alias(
                "sentiment"
            ),
        )
        .withColumn(
            "previous_mentions",
            F.coalesce(F.sum("mentions").over(previous_month_window), F.lit(0)),
        )
        .withColumn("gain", F.col("mentions") - F.col("previous_mentions"))
        .filter(F.col("gain") > 0)
    )
    return top_per_group(
        trending_df, ["year", "month"], [F.desc("gain"), "ticker"], top_k
    ).select(
        "year",
        "month",
        "ticker",
        "rank",
        "mentions",
        "previous_mentions",
        "gain",
        "communities",
        "sentiment",
    )


def mention_spikes(
    ticker_comments_df: DataFrame,
    baseline_days: int = 28,
    factor: float = 3.0,
    min_mentions: int = defaults.MIN_MENTIONS,
) -> DataFrame:
    """Count daily mentions per ticker and flag a ``spike`` above ``factor`` times the mean of the preceding days."""
    dated_df = ticker_comments_df.filter(F.col("created_at").isNotNull()).withColumn(
        "date", utc_date(F.col("created_at"))
    )
    baseline_window = (
        Window.partitionBy("ticker")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-baseline_days, -1)
    )
    mentions = F.col("mentions")
    return (
        explode_mentions(dated_df)
        .groupBy("ticker", "date")
        .agg(F.count("*").alias("mentions"))
        .withColumn(
            "baseline",
            F.coalesce(F.sum(mentions).over(baseline_window), F.lit(0)) / baseline_days,
        )
        .withColumn(
            "spike",
            (mentions >= min_mentions) & (mentions > factor * F.col("baseline")),
        )
    )


def community_divergence(
    sums_df: DataFrame, min_mentions: int = defaults.MIN_MENTIONS
) -> DataFrame:
    """Compare a ticker's mentions and sentiment in each subreddit with those in all other subreddits.

    ``attention_lift`` is the ticker's share of the subreddit's mentions divided by its share of all mentions.
    Materialize ``sums_df`` first, as it is read several times.
    """
    subreddit_mentions = F.col("total_mentions_sub")
    global_mentions = F.col("total_mentions_all")
    model_totals_df = sums_df.groupBy("model").agg(F.sum("mentions").alias("all_talk"))
    other_sentiment_sum = F.col("total_sentiment_all") - F.col("total_sentiment_sub")
    return (
        compute_ticker_totals(sums_df)
        .withColumn(
            "own_talk",
            F.sum(subreddit_mentions).over(Window.partitionBy("model", "subreddit")),
        )
        .filter(subreddit_mentions >= min_mentions)
        .join(model_totals_df, "model", "left")
        .select(
            "model",
            "subreddit",
            "ticker",
            subreddit_mentions.alias("mentions"),
            (F.col("total_sentiment_sub") / subreddit_mentions).alias("sentiment"),
            (global_mentions - subreddit_mentions).alias("other_mentions"),
            F.try_divide(
                other_sentiment_sum, global_mentions - subreddit_mentions
            ).alias("other_sentiment"),
            (
                (subreddit_mentions / F.col("own_talk"))
                / (global_mentions / F.col("all_talk"))
            ).alias("attention_lift"),
        )
    )


def repeated_message_effect(scored_df: DataFrame, score: str) -> DataFrame:
    """Return sentiment sums before and after deduplication for monthly signals with duplicate comment bodies.

    Bodies are compared by SHA-256 digest to avoid shuffling the text.
    """
    deduplicated_df = scored_df.groupBy(
        *COMMUNITY_MONTH_KEY,
        F.unhex(F.sha2("body", 256)).alias("digest"),
        "tickers",
        score,
    ).agg(
        F.count("*").alias("copies"), fixed_point_sum(F.col(score)).alias("score_sum")
    )
    return (
        explode_mentions(deduplicated_df)
        .groupBy(*SIGNAL_KEY)
        .agg(
            F.sum("copies").alias("mentions"),
            F.count("*").alias("distinct_bodies"),
            F.max("copies").alias("largest_repeat"),
            round_sum(F.sum("score_sum")).alias("sentiment_sum"),
            round_sum(fixed_point_sum(F.col(score))).alias("distinct_sentiment_sum"),
        )
        .filter(F.col("largest_repeat") > 1)
    )


def author_level_sentiment(scored_df: DataFrame, score: str) -> DataFrame:
    """Compute monthly sentiment with known authors weighted equally, and the top author's share of mentions."""
    author_stats_df = (
        explode_mentions(scored_df.filter(has_known_author()))
        .groupBy(*SIGNAL_KEY, "author")
        .agg(
            F.count("*").alias("said"),
            (fixed_point_sum(F.col(score)).cast("double") / F.count("*")).alias(
                "voice"
            ),
        )
    )
    return author_stats_df.groupBy(*SIGNAL_KEY).agg(
        F.sum("said").alias("mentions"),
        F.count("*").alias("authors"),
        (F.max("said") / F.sum("said")).alias("top_author_share"),
        (round_sum(fixed_point_sum(F.col("voice"))) / F.count("*")).alias("sentiment"),
    )
