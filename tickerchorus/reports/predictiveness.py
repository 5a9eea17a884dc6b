"""Reports on how well sentiment predicts forward returns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerchorus.functions.dates import utc_date
from tickerchorus.functions.numeric import safe_corr, relative_change
from tickerchorus.operators.prices import (
    compute_forward_trade_prices,
    next_month_growth,
)
from tickerchorus.operators.sentiment import model_scores
from tickerchorus.operators.signals import COMMUNITY_MONTH_KEY, with_sentiment
from tickerchorus.operators.symbols import explode_mentions


def signal_return_correlation(
    sentiment_sums: DataFrame, prices: DataFrame, min_tickers: int = 3
) -> DataFrame:
    """Compute the Spearman correlation of summed sentiment with next month's return per model, community and month."""
    group_keys = ["model", *COMMUNITY_MONTH_KEY]

    def compute_average_rank(value: Column) -> Column:
        rank_window = Window.partitionBy(*group_keys).orderBy(value)
        return (F.rank().over(rank_window) + F.count("*").over(rank_window)) / 2

    return (
        with_sentiment(sentiment_sums)
        .join(next_month_growth(prices), ["ticker", "year", "month"])
        .withColumns(
            {
                "signal": compute_average_rank(F.col("sentiment_sum")),
                "outcome": compute_average_rank(F.col("growth") - 1),
            }
        )
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("tickers"),
            F.round(safe_corr(F.col("signal"), F.col("outcome")), 10).alias(
                "rank_correlation"
            ),
        )
        .filter(F.col("tickers") >= min_tickers)
    )


def mention_forward_returns(
    scored_comments: DataFrame,
    score_columns: Mapping[str, str],
    prices: DataFrame,
    holding_days: int = 5,
    max_wait_days: int = 7,
) -> DataFrame:
    """Aggregate returns over the trading days after each ticker mention by model, community and ``mood``."""
    sentiment = F.col("sentiment")
    mention_count = F.col("mentions")
    sentiment_label = (
        F.when(sentiment > 0, "positive")
        .when(sentiment < 0, "negative")
        .otherwise("neutral")
    )
    dated_comments_df = scored_comments.filter(
        F.col("created_at").isNotNull()
    ).withColumn("date", utc_date(F.col("created_at")))
    daily_mentions_df = (
        explode_mentions(model_scores(dated_comments_df, score_columns))
        .groupBy("model", "subreddit", sentiment_label.alias("mood"), "ticker", "date")
        .agg(F.count("*").alias("mentions"))
    )
    entry_price = F.col("entry_price")
    exit_price = F.col("exit_price")
    return (
        daily_mentions_df.join(
            compute_forward_trade_prices(prices, holding_days, max_wait_days),
            ["ticker", "date"],
        )
        .groupBy("model", "subreddit", "mood")
        .agg(
            F.sum(mention_count).alias("mentions"),
            F.sum(F.when(exit_price > entry_price, mention_count).otherwise(0)).alias(
                "rises"
            ),
            (
                F.sum(mention_count * relative_change(entry_price, exit_price))
                / F.sum(mention_count)
            ).alias("mean_return"),
        )
    )
