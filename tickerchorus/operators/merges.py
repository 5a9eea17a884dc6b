"""Compute the changes that an incoming batch makes to a target table.

Each function returns only the rows to upsert. Target rows carry source metadata, so merges are
idempotent and batches may be applied in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerchorus.operators.key_filter import split_by_keys, deduplicate_rows
from tickerchorus.operators.ranking import first_per_key
from tickerchorus.operators.signals import SIGNAL_KEY
from tickerchorus.sources import schemas

PRICE_KEY = ["date", "ticker"]
# Quotes for the same date and ticker are compared by these columns in order; the greatest is kept.
QUOTE_PRECEDENCE = ("fetched_at", "download_id", "close")
ADDITIVE_COLUMNS = ("mentions", "scored", "score_sum")


def build_initial_comments(comments: DataFrame, columnar: bool = False) -> DataFrame:
    """Build the initial load of the merged comment table, dropping exact duplicates.

    A ``columnar`` input is cheaper to rescan than to shuffle, so candidate duplicates are first found by ID alone.
    """
    deduplicated = (
        deduplicate_rows(comments, ["comment_id"]) if columnar else comments.distinct()
    )
    return deduplicated.withColumns(
        {"line_id": F.lit(None).cast("long"), "action": F.lit("kept")}
    )


def get_latest_lines(lines: DataFrame) -> DataFrame:
    """Return the latest parsed line per comment by ``retrieved_at``, breaking ties by highest ``line_id``."""
    return first_per_key(
        lines, ["comment_id"], [F.desc("retrieved_at"), F.desc("line_id")]
    )


def get_comment_upserts(target: DataFrame, source: DataFrame) -> DataFrame:
    """Return the rows from :func:`get_latest_lines` that insert or update a comment.

    The previous version is kept in ``replaced``. Versions are ordered by ``retrieved_at``, then ``line_id``;
    on equal timestamps, a row from the initial load takes precedence.
    """
    candidates, _ = split_by_keys(target, source, ["comment_id"])
    matched = candidates.join(source, "comment_id", "left_semi").select(
        "comment_id", F.struct("*").alias("replaced")
    )
    existing = F.col("replaced")
    is_newer = (F.col("retrieved_at") > existing["retrieved_at"]) | (
        (F.col("retrieved_at") == existing["retrieved_at"])
        & (F.col("line_id") > existing["line_id"])
    )
    action = F.when(existing["action"] != "inserted", "updated").otherwise("inserted")
    upserts = source.join(matched, "comment_id", "left").filter(
        existing.isNull() | is_newer
    )
    return upserts.withColumn("action", action).select(
        *schemas.MERGED_COMMENTS.names, existing
    )


def build_initial_prices(closes: DataFrame) -> DataFrame:
    """Build the initial load of the merged price table from one close per date and ticker."""
    source_metadata = {
        "fetched_at": F.lit(None).cast("timestamp"),
        "download_id": F.lit(None).cast("long"),
    }
    return closes.withColumns(
        {"previous_close": F.col("close"), "action": F.lit("kept"), **source_metadata}
    )


def get_price_upserts(target: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return the quotes that insert or update a close. Any quote supersedes a row from the initial load."""
    latest_quotes = deduplicate_quotes(quotes, PRICE_KEY, QUOTE_PRECEDENCE)
    existing = target.select(
        *PRICE_KEY, "previous_close", F.struct(*QUOTE_PRECEDENCE).alias("stored")
    )
    should_upsert = F.col("stored")["fetched_at"].isNull() | (
        F.struct(*QUOTE_PRECEDENCE) > F.col("stored")
    )
    previous = F.col("previous_close")
    action = (
        F.when(previous.isNull(), "inserted")
        .when(F.col("close") != previous, "restated")
        .otherwise("kept")
    )
    upserts = latest_quotes.join(existing, PRICE_KEY, "left").filter(should_upsert)
    return upserts.withColumn("action", action).select(schemas.MERGED_PRICES.names)


def deduplicate_quotes(
    quotes: DataFrame, keys: list[str], precedence: tuple[str, ...]
) -> DataFrame:
    """Keep the quote with the greatest ``precedence`` values per key. Supports streaming DataFrames."""
    return (
        quotes.groupBy(*keys)
        .agg(F.max(F.struct(*precedence)).alias("best"))
        .select(*keys, "best.*")
    )


def compute_panel_changes(target: DataFrame, signed_sums: DataFrame) -> DataFrame:
    """Add monthly sums to the target panel, or subtract those marked ``retracted``.

    Returns new totals for the changed keys, flagged ``emptied`` where no mentions remain.
    """

    def net_sum(name: str) -> Column:
        return F.sum(
            F.when(F.col("retracted"), -F.col(name)).otherwise(F.col(name))
        ).alias(name)

    deltas = signed_sums.groupBy(*SIGNAL_KEY).agg(*map(net_sum, ADDITIVE_COLUMNS))
    deltas = deltas.filter(" or ".join(f"{name} <> 0" for name in ADDITIVE_COLUMNS))
    return (
        target.join(deltas, list(SIGNAL_KEY), "left_semi")
        .unionByName(deltas)
        .groupBy(*SIGNAL_KEY)
        .agg(*(F.sum(name).alias(name) for name in ADDITIVE_COLUMNS))
        .withColumn("emptied", F.col("mentions") == 0)
    )
