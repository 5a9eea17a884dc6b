"""Jobs that ingest new batches and incrementally update stored tables.

All jobs can be interrupted at any point and safely rerun, with the same batch or the next one.
Invalid rows are written to a ``quarantine`` folder next to the table, with a rejection reason.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerchorus.jobs.stages import read_allocations
from tickerchorus.operators import archive, merges, signals
from tickerchorus.operators.comments import is_usable
from tickerchorus.operators.holdings import get_rejected_allocations
from tickerchorus.operators.prices import (
    get_rejected_quotes,
    get_usable_closes,
    get_usable_quotes,
)
from tickerchorus.reports import quality
from tickerchorus.runtime import run_concurrently, materialize
from tickerchorus.sources import inputs, schemas
from tickerchorus.sources.formats import empty_dataframe
from tickerchorus.sources.keyed_table import KeyedTable, RangePartitionedTable
from tickerchorus.sources.versions import publish_parquet

IDS_PER_RANGE = 1 << 22


def ingest_lines(spark: SparkSession, lines_path: str, output_path: str) -> str:
    """Publish raw archive lines as a typed table partitioned by year and month, and return its path."""
    parsed_df, malformed_df = _read_and_split_lines(spark, lines_path)
    # Rebalancing writes a small month to one file and splits a large one across several tasks.
    rebalanced_df = parsed_df.select(schemas.INGESTED_LINES.names).hint(
        "rebalance", "year", "month"
    )
    table_path, _ = run_concurrently(
        spark,
        partial(
            publish_parquet, rebalanced_df, f"{output_path}/comments", "year", "month"
        ),
        partial(publish_parquet, malformed_df, f"{output_path}/quarantine"),
    )
    return table_path


def _read_and_split_lines(
    spark: SparkSession, path: str
) -> tuple[DataFrame, DataFrame]:
    return archive.split_lines(
        inputs.rebalance_records(
            inputs.read_records(spark, path, schemas.ARCHIVE_LINES), path
        )
    )


def comment_table(spark: SparkSession, folder: str) -> RangePartitionedTable:
    """Return the table holding the latest version of each comment, maintained by :func:`merge_comments`.

    Forums assign IDs chronologically, so a batch of recent comments touches few range partitions.
    """
    key = "comment_id"
    return RangePartitionedTable(
        spark,
        f"{folder}/comments",
        schemas.MERGED_COMMENTS,
        [key],
        by=key,
        width=IDS_PER_RANGE,
    )


def line_quarantine_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of malformed lines from all batches passed to :func:`merge_comments`."""
    return KeyedTable(
        spark, f"{folder}/quarantine/lines", schemas.MALFORMED_LINES, ["line_id"]
    )


def start_comment_table(
    spark: SparkSession, folder: str, stored: str | None = None
) -> RangePartitionedTable:
    """Create the comment table if it does not exist, either empty or seeded from the ``stored`` archive."""
    table = comment_table(spark, folder)
    comments_df = (
        inputs.read_records(spark, stored, schemas.COMMENTS)
        if stored
        else empty_dataframe(spark, schemas.COMMENTS)
    )
    table.create(
        merges.build_initial_comments(
            comments_df, columnar=bool(stored) and inputs.is_parquet(stored)
        )
    )
    return table


def merge_comments(
    spark: SparkSession, lines_path: str, folder: str, stored: str | None = None
) -> RangePartitionedTable:
    """Upsert raw lines into the comment table, so that edits, deletions and new votes replace older versions."""
    table, (parsed_df, malformed_df) = run_concurrently(
        spark,
        partial(start_comment_table, spark, folder, stored),
        partial(_read_and_split_lines, spark, lines_path),
    )
    latest_df, _ = run_concurrently(
        spark,
        partial(materialize, merges.get_latest_lines(parsed_df)),
        partial(line_quarantine_table(spark, folder).upsert, malformed_df),
    )
    table.upsert(merges.get_comment_upserts(table.read_near(latest_df), latest_df))
    return table


def price_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of the best known closing price per date and ticker, maintained by :func:`merge_prices`."""
    return KeyedTable(
        spark, f"{folder}/prices", schemas.MERGED_PRICES, merges.PRICE_KEY
    )


def quote_quarantine_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of distinct rejected quotes from all batches passed to :func:`merge_prices`."""
    return KeyedTable(
        spark, f"{folder}/quarantine/quotes", schemas.REJECTED_QUOTES, ["digest"]
    )


def start_price_table(
    spark: SparkSession, folder: str, stored: str | None = None, wide: bool = False
) -> KeyedTable:
    """Create the price table if it does not exist, either empty or seeded from the valid ``stored`` closing prices."""
    table = price_table(spark, folder)
    closes_df = (
        inputs.read_prices(spark, stored, wide=wide)
        if stored
        else empty_dataframe(spark, schemas.PRICES)
    )
    table.create(merges.build_initial_prices(get_usable_closes(closes_df)))
    return table


def merge_prices(
    spark: SparkSession,
    downloads_path: str,
    folder: str,
    stored: str | None = None,
    *,
    wide_prices: bool = False,
) -> KeyedTable:
    """Upsert price downloads into the price table, which is initialized from the ``stored`` closing prices."""
    quotes_df = inputs.read_records(spark, downloads_path, schemas.PRICE_DOWNLOADS)
    digest_fields = F.struct(
        "download_id",
        F.unix_micros("fetched_at").alias("fetched_at"),
        "date",
        "ticker",
        "close",
    )
    rejected_df = (
        get_rejected_quotes(quotes_df)
        .distinct()
        .withColumn("digest", F.sha2(F.to_json(digest_fields), 256))
    )
    table, _ = run_concurrently(
        spark,
        partial(start_price_table, spark, folder, stored, wide_prices),
        partial(quote_quarantine_table(spark, folder).upsert, rejected_df),
    )
    table.upsert(merges.get_price_upserts(table.read(), get_usable_quotes(quotes_df)))
    return table


def panel_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of one model's monthly sums, from which :func:`signals.with_sentiment` derives sentiment."""
    return KeyedTable(
        spark, f"{folder}/panel", schemas.MONTHLY_SUMS, signals.SIGNAL_KEY
    )


def refresh_panel(
    comments: KeyedTable,
    panel: KeyedTable,
    annotate: Callable[[DataFrame], DataFrame],
    score: str,
) -> None:
    """Incrementally refresh a panel from the comment table. ``annotate`` adds ``tickers`` and the ``score`` column.

    The first call scores every comment. Later calls read only the changes since the last refresh, score
    both versions of each row, and update the exact sums by subtracting the old and adding the new. The
    panel records the last comment table version it processed, which prevents double counting.
    """
    panel_version = panel.version()
    latest_version = comments.version()
    if latest_version is None or panel_version == latest_version:
        return

    def aggregate_scores(df: DataFrame, *group_cols: str) -> DataFrame:
        monthly_df = signals.aggregate_monthly_sums(
            annotate(df.filter(is_usable())), {score: score}, group_cols
        )
        return monthly_df.withColumn(
            "score_sum", F.col("score_sum").cast(schemas.EXACT_SUM)
        )

    if panel_version is None:
        panel.create(aggregate_scores(comments.read(latest_version)), latest_version)
        return
    changes_df = comments.changes(panel_version, latest_version)
    old_df = changes_df.select("replaced.*").withColumn("retracted", F.lit(True))
    new_df = changes_df.drop("replaced").withColumn("retracted", F.lit(False))
    deltas_df = materialize(aggregate_scores(old_df.unionByName(new_df), "retracted"))
    panel.upsert(
        merges.compute_panel_changes(panel.read(), deltas_df),
        latest_version,
        deleted="emptied",
    )


def validate_allocations(
    spark: SparkSession,
    weights_path: str,
    prices_path: str,
    output_path: str,
    *,
    wide_prices: bool = False,
) -> DataFrame:
    """Quarantine invalid rows in the submitted weights and return a data quality report for each model."""
    allocations_df = read_allocations(spark, weights_path)
    publish_parquet(
        get_rejected_allocations(allocations_df), f"{output_path}/quarantine"
    )
    return quality.allocation_checks(
        allocations_df, inputs.read_prices(spark, prices_path, wide=wide_prices)
    )
