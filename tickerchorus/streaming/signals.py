"""Incrementally update the monthly sentiment panel and the portfolio weights derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickerchorus import defaults
from tickerchorus.operators import signals
from tickerchorus.operators.weights import compute_portfolio_weights
from tickerchorus.runtime import materialize
from tickerchorus.sources import schemas
from tickerchorus.sources.keyed_table import KeyedTable
from tickerchorus.streaming.running import start


def start_monthly_sentiment(
    scored: DataFrame, score: str, folder: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Start a query that upserts the monthly sums updated by each micro-batch of scored comments."""
    spark = scored.sparkSession
    panel_table = _panel_table(spark, folder)
    return [
        start(
            spark,
            _build_monthly_sums_writer(scored, score).foreachBatch(panel_table.upsert),
            f"{folder}/checkpoint",
            interval,
        )
    ]


def read_monthly_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current mention counts and sentiment per subreddit, month and ticker."""
    panel_df = signals.with_sentiment(_panel_table(spark, folder).read())
    return panel_df.select(
        *signals.SIGNAL_KEY, "mentions", "sentiment_sum", "sentiment"
    )


def start_portfolio_weights(
    scored: DataFrame,
    score: str,
    folder: str,
    interval: str | None = None,
    *,
    min_mentions: int = defaults.MIN_MENTIONS,
    top_k: int = defaults.TOP_K,
    smoothing: float = defaults.SMOOTHING,
) -> list[StreamingQuery]:
    """Start a query that publishes top signals and weights after each micro-batch of scored comments.

    Eligibility depends on subreddit-level totals, so one comment can affect any month in its own
    subreddit but no other subreddit. Weights are recomputed only for subreddits in the micro-batch.
    """
    spark = scored.sparkSession
    panel_table = _panel_table(spark, folder)
    weight_table = _weight_table(spark, folder)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        panel_table.upsert(batch_df, batch_id)
        affected_subreddits_df = batch_df.select("subreddit").distinct()
        monthly_sums_df = panel_table.read(batch_id).join(
            affected_subreddits_df, "subreddit", "left_semi"
        )
        top_signals_df = signals.select_top_signals(
            signals.filter_eligible_signals(monthly_sums_df, min_mentions, runs=()),
            top_k,
            runs=(),
        )
        previous_weights_df = weight_table.read(batch_id - 1).join(
            affected_subreddits_df, "subreddit", "left_semi"
        )
        weight_table.rewrite(
            previous_weights_df,
            compute_portfolio_weights(top_signals_df, smoothing, top_k, runs=()),
            batch_id,
        )

    return [
        start(
            spark,
            _build_monthly_sums_writer(scored, score).foreachBatch(publish_batch),
            f"{folder}/checkpoint",
            interval,
        )
    ]


def read_portfolio_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return the portfolio weights as of the last completed micro-batch."""
    return _weight_table(spark, folder).read()


def _panel_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{folder}/sums",
        schemas.MONTHLY_SUMS,
        signals.SIGNAL_KEY,
        keep_history=False,
    )


def _weight_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{folder}/weights",
        schemas.WEIGHTS,
        signals.SIGNAL_KEY,
        keep_history=False,
    )


def _build_monthly_sums_writer(scored: DataFrame, score: str) -> DataStreamWriter:
    monthly_sums_df = signals.aggregate_monthly_sums(
        scored.withColumn(score, F.col(score).cast("double")), {score: score}
    )
    return monthly_sums_df.select(schemas.MONTHLY_SUMS.names).writeStream.outputMode(
        "update"
    )
