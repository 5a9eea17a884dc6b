"""Aggregate ticker mentions by event time into sliding windows and bursts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerchorus.functions.numeric import fixed_point_sum, round_sum
from tickerchorus.operators import bursts
from tickerchorus.operators.symbols import explode_mentions
from tickerchorus.runtime import materialize
from tickerchorus.sources import schemas
from tickerchorus.sources.keyed_table import KeyedTable
from tickerchorus.streaming.running import deduplicate_stream, start


def start_sliding_buzz(
    scored: DataFrame,
    score: str,
    folder: str,
    interval: str | None = None,
    *,
    length: str = "24 hours",
    step: str = "6 hours",
) -> list[StreamingQuery]:
    """Upsert each ticker's mention counts and sentiment for the sliding windows that a batch updates."""
    spark = scored.sparkSession
    score_col = F.col(score)
    windows_df = (
        _extract_timestamped_mentions(scored, score)
        .groupBy("ticker", F.window("created_at", length, step))
        .agg(
            F.count("*").alias("mentions"),
            F.count_if(score_col > 0).alias("positive"),
            F.count_if(score_col < 0).alias("negative"),
            (round_sum(fixed_point_sum(score_col)) / F.count("*")).alias("sentiment"),
        )
        .withColumn("window_start", F.col("window.start"))
    )
    writer = windows_df.writeStream.outputMode("update").foreachBatch(
        _window_table(spark, folder).upsert
    )
    return [start(spark, writer, f"{folder}/checkpoint", interval)]


def read_sliding_buzz(spark: SparkSession, folder: str) -> DataFrame:
    """Read all windows with at least one mention so far."""
    return _window_table(spark, folder).read()


def start_ticker_bursts(
    named: DataFrame,
    folder: str,
    interval: str | None = None,
    *,
    gap_seconds: int = bursts.DEFAULT_GAP_SECONDS,
) -> list[StreamingQuery]:
    """Sessionize mentions per subreddit and ticker, with a maximum inactivity gap of ``gap_seconds``.

    Spark's session windows either drop late rows or rewrite every session on every batch. So the stored
    sessions serve as the state: each batch is merged with adjacent sessions, and superseded ones are deleted.
    """
    spark = named.sparkSession
    sessions = _session_table(spark, folder)

    def merge_batch(mentions_df: DataFrame, batch_id: int) -> None:
        spans_df = materialize(bursts.aggregate_mention_spans(mentions_df, gap_seconds))
        # A literal bound on a numeric column allows predicate pushdown, so the scan skips older history.
        cutoff = spans_df.agg(F.unix_seconds(F.min("first_at")) - gap_seconds).first()[
            0
        ]
        adjacent_df = bursts.find_adjacent_runs(
            sessions.read(batch_id - 1).filter(F.col("last_second") >= cutoff),
            spans_df,
            gap_seconds,
        )
        merged_df = bursts.merge_spans(
            adjacent_df.drop("last_second").unionByName(spans_df), gap_seconds
        )
        sessions.rewrite(
            adjacent_df,
            merged_df.withColumn("last_second", F.unix_seconds("last_at")),
            batch_id,
        )

    writer = _extract_timestamped_mentions(named).writeStream.foreachBatch(merge_batch)
    return [start(spark, writer, f"{folder}/checkpoint", interval)]


def read_ticker_bursts(
    spark: SparkSession, folder: str, min_mentions: int = 2
) -> DataFrame:
    """Read sessions with at least ``min_mentions``. Smaller ones stay stored, since a late comment can extend them."""
    return (
        _session_table(spark, folder)
        .read()
        .filter(F.col("mentions") >= min_mentions)
        .drop("last_second")
    )


def _extract_timestamped_mentions(named: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate the comments that have a creation time and explode them into ticker mentions."""
    timestamped_df = named.filter(F.col("created_at").isNotNull())
    required_id = F.coalesce(
        "comment_id",
        F.raise_error("Telling copies apart needs a comment_id on every comment."),
    )
    projected_df = timestamped_df.select(
        required_id.alias("comment_id"),
        "subreddit",
        "created_at",
        "tickers",
        *extra_cols,
    )
    return explode_mentions(deduplicate_stream(projected_df, "comment_id"))


def _window_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{folder}/windows",
        schemas.MENTION_WINDOWS,
        ["ticker", "window_start"],
        keep_history=False,
    )


def _session_table(spark: SparkSession, folder: str) -> KeyedTable:
    keys = [*bursts.TOPIC_KEY, "first_at"]
    return KeyedTable(
        spark,
        f"{folder}/runs",
        schemas.MENTION_SESSIONS,
        keys,
        sort_by="last_second",
        keep_history=False,
    )
