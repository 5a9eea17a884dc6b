"""Sessionize mentions into runs separated by an inactivity gap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TOPIC_KEY = ("subreddit", "ticker")
DEFAULT_GAP_SECONDS = 3600


def aggregate_mention_spans(
    mentions: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS
) -> DataFrame:
    """Pre-aggregate mentions into one span per topic and ``gap_seconds`` time bucket.

    Mentions in the same bucket always belong to the same run, so :func:`merge_spans` receives one
    row per bucket rather than one per mention, even for high-volume topics.
    """
    time_bucket = F.floor(F.unix_seconds("created_at") / gap_seconds).alias("slot")
    return (
        mentions.groupBy(*TOPIC_KEY, time_bucket)
        .agg(*_span_aggregates("created_at", "created_at", F.count("*")))
        .drop("slot")
    )


def merge_spans(spans: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Merge spans of the same topic that overlap or are at most ``gap_seconds`` apart."""
    topic_window = Window.partitionBy(*TOPIC_KEY).orderBy("first_at")
    prev_max_end = F.max("last_at").over(
        topic_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "after_pause",
            F.unix_seconds("first_at") - F.unix_seconds(prev_max_end) > gap_seconds,
        )
        .withColumn("run", F.count_if("after_pause").over(topic_window))
        .groupBy(*TOPIC_KEY, "run")
        .agg(*_span_aggregates("first_at", "last_at", F.sum("mentions")))
        .drop("run")
    )


def find_adjacent_runs(
    runs: DataFrame, spans: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS
) -> DataFrame:
    """Return the existing runs that could merge with the new spans."""
    bounds = spans.groupBy(*TOPIC_KEY).agg(
        (F.unix_seconds(F.min("first_at")) - gap_seconds).alias("earliest"),
        (F.unix_seconds(F.max("last_at")) + gap_seconds).alias("latest"),
    )
    overlaps_bounds = (F.unix_seconds("last_at") >= F.col("earliest")) & (
        F.unix_seconds("first_at") <= F.col("latest")
    )
    return (
        runs.join(bounds, list(TOPIC_KEY))
        .filter(overlaps_bounds)
        .drop("earliest", "latest")
    )


def _span_aggregates(
    start_col: str, end_col: str, mention_count: Column
) -> list[Column]:
    return [
        F.min(start_col).alias("first_at"),
        F.max(end_col).alias("last_at"),
        mention_count.alias("mentions"),
    ]
