"""Aggregate scored comments into monthly signals and picks.

:func:`aggregate_monthly_sums` is the only step that processes one row per mention. It uses map-side
aggregation, so a dominant ticker or community does not cause skew. Every later window spans
either the months of one ticker or the tickers of one month.

``runs`` lists the key columns that identify an independent run: the model and, in a parameter
sweep, the parameter being varied.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tickerchorus import defaults
from tickerchorus.functions.numeric import fixed_point_sum, finite, round_sum
from tickerchorus.operators.ranking import top_per_group
from tickerchorus.operators.symbols import explode_mentions
from tickerchorus.sources import schemas

MODEL_KEY = ("model",)
COMMUNITY_MONTH_KEY = ("subreddit", "year", "month")
SIGNAL_KEY = (*COMMUNITY_MONTH_KEY, "ticker")
SIGNAL_SCORE = "monthly_mention_sentiment_score"


def aggregate_monthly_sums(
    comments: DataFrame, score_cols: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate scored comments with ``tickers`` to one row per model, community, month and ticker.

    ``score_cols`` maps each model to any numeric column. The result has ``mentions``, ``scored``
    (the number of mentions with a finite score) and their exact ``score_sum``. All three measures
    are additive. Supports batch and streaming DataFrames.
    """
    all_integral = all(
        isinstance(comments.schema[column].dataType, IntegralType)
        for column in score_cols.values()
    )

    def aggregate_scores(model: str, column: str) -> Column:
        score = F.col(column) if all_integral else finite(F.col(column))
        total = (
            fixed_point_sum(score, decimals=0)
            if all_integral
            else fixed_point_sum(score)
        )
        return F.struct(
            F.lit(model).alias("model"),
            F.count(score).alias("scored"),
            total.alias("score_sum"),
        )

    model_aggregates = F.array(
        *(aggregate_scores(model, column) for model, column in score_cols.items())
    )
    return (
        explode_mentions(comments)
        .groupBy(*by, *SIGNAL_KEY)
        .agg(F.count("*").alias("mentions"), model_aggregates.alias("models"))
        .select(*by, *SIGNAL_KEY, "mentions", F.inline("models"))
    )


def with_sentiment(sums: DataFrame) -> DataFrame:
    """Add the rounded ``sentiment_sum`` and the mean ``sentiment``, which is null if nothing was scored."""
    return sums.withColumn("sentiment_sum", round_sum(F.col("score_sum"))).withColumn(
        "sentiment", F.try_divide("sentiment_sum", "scored")
    )


def with_community_totals(
    sums: DataFrame, runs: Sequence[str] = MODEL_KEY, point_in_time: bool = False
) -> DataFrame:
    """Add totals per community and ticker over all months, or running totals if ``point_in_time`` is set."""
    ticker_window = Window.partitionBy(*runs, "subreddit", "ticker")
    if point_in_time:
        ticker_window = ticker_window.orderBy("year", "month").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
    return sums.withColumns(
        {
            "total_mentions_sub": F.sum("mentions").over(ticker_window),
            "total_sentiment_sub": round_sum(F.sum("score_sum").over(ticker_window)),
        }
    )


def compute_overall_totals(sums: DataFrame) -> DataFrame:
    """Compute totals per model and ticker over all communities and months."""
    return sums.groupBy("model", "ticker").agg(
        F.sum("mentions").alias("total_mentions_all"),
        round_sum(F.sum("score_sum")).alias("total_sentiment_all"),
    )


def is_eligible(min_mentions: int | Column = defaults.MIN_MENTIONS) -> Column:
    """Check whether a ticker has at least ``min_mentions`` and positive total sentiment in its community."""
    return (F.col("total_mentions_sub") >= min_mentions) & (
        F.col("total_sentiment_sub") > 0
    )


def filter_eligible_signals(
    sums: DataFrame,
    min_mentions: int = defaults.MIN_MENTIONS,
    runs: Sequence[str] = MODEL_KEY,
    point_in_time: bool = False,
) -> DataFrame:
    """Keep the monthly rows of eligible tickers, including months with few mentions or negative sentiment.

    By default eligibility uses the full period, which introduces look-ahead bias: early signals depend
    on later comments. ``point_in_time`` uses only the data available at the end of each month.
    """
    return with_sentiment(
        with_community_totals(sums, runs, point_in_time).filter(
            is_eligible(min_mentions)
        )
    )


def build_signal_panel(
    sums: DataFrame,
    min_mentions: int = defaults.MIN_MENTIONS,
    point_in_time: bool = False,
) -> DataFrame:
    """Return eligible signals with community and overall totals. Reads ``sums`` twice, so materialize it first."""
    eligible = filter_eligible_signals(sums, min_mentions, point_in_time=point_in_time)
    return eligible.join(
        compute_overall_totals(sums), ["model", "ticker"], "left"
    ).select("model", *schemas.PANEL.names)


def compute_ticker_totals(
    sums: DataFrame, min_mentions: int = defaults.MIN_MENTIONS
) -> DataFrame:
    """Compute totals and an ``eligible`` flag per model, community and ticker.

    Reads ``sums`` twice, so materialize it first.
    """
    community_totals = sums.groupBy("model", "subreddit", "ticker").agg(
        F.sum("mentions").alias("total_mentions_sub"),
        round_sum(F.sum("score_sum")).alias("total_sentiment_sub"),
    )
    return community_totals.join(
        compute_overall_totals(sums), ["model", "ticker"], "left"
    ).select(
        "model",
        "subreddit",
        "ticker",
        *schemas.TOTALS.names,
        is_eligible(min_mentions).alias("eligible"),
    )


def signal_score() -> Column:
    """Return mentions times mean sentiment, so a high score requires both volume and positive sentiment."""
    return round_sum(F.col("mentions") * F.col("sentiment"))


def select_top_signals(
    panel: DataFrame,
    top_k: int = defaults.TOP_K,
    runs: Sequence[str] = MODEL_KEY,
    score: Column | None = None,
) -> DataFrame:
    """Select and ``rank`` the top tickers per community and month, breaking ties alphabetically by ticker."""
    scored = panel.withColumn(SIGNAL_SCORE, signal_score() if score is None else score)
    picks = top_per_group(
        scored, [*runs, *COMMUNITY_MONTH_KEY], [F.desc(SIGNAL_SCORE), "ticker"], top_k
    )
    return picks.withColumnsRenamed(
        {"mentions": "monthly_mentions", "sentiment": "monthly_sentiment"}
    )
