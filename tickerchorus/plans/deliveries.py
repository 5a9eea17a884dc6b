"""Queries that apply incremental loads to stored tables and return the updated tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerchorus.jobs import curves, upkeep
from tickerchorus.operators.signals import SIGNAL_KEY, with_sentiment
from tickerchorus.plans.corpus import Corpus
from tickerchorus.runtime import new_work_folder
from tickerchorus.sources import schemas
from tickerchorus.sources.dataset import Dataset
from tickerchorus.sources.formats import read_parquet


def ingest_archive_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest raw archive lines into a typed table, quarantining malformed lines."""
    table_path = upkeep.ingest_lines(
        spark,
        Dataset(spark, folder).path("archive_lines"),
        new_work_folder(spark, "ingest"),
    )
    return read_parquet(spark, table_path, schemas.INGESTED_LINES)


def merge_refetched_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Merge archive lines into the comment table and return it with each comment's merge ``action``."""
    get_path = Dataset(spark, folder).path
    table = upkeep.merge_comments(
        spark,
        get_path("archive_lines"),
        new_work_folder(spark, "merge"),
        get_path("comments"),
    )
    return table.read().drop("line_id")


def merge_price_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert downloads into the price table and return it with each row's pre-merge close."""
    get_path = Dataset(spark, folder).path
    table = upkeep.merge_prices(
        spark,
        get_path("price_downloads"),
        new_work_folder(spark, "merge"),
        get_path("prices"),
    )
    return table.read().drop("fetched_at", "download_id")


def refresh_monthly_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the dictionary panel after comment inserts, updates and deletes, adding ``previous_mentions``."""
    corpus = Corpus(spark, folder)
    work_dir = new_work_folder(spark, "refresh")
    comments = upkeep.start_comment_table(spark, work_dir, corpus.path("comments"))
    panel = upkeep.panel_table(spark, work_dir)
    refresh = partial(
        upkeep.refresh_panel,
        comments,
        panel,
        corpus.scorer("dictionary"),
        "normalized_sentiment_score",
    )
    refresh()
    previous_panel = panel.read().select(
        *SIGNAL_KEY, F.col("mentions").alias("previous_mentions")
    )
    upkeep.merge_comments(spark, corpus.path("archive_lines"), work_dir)
    refresh()
    return (
        with_sentiment(panel.read())
        .join(previous_panel, list(SIGNAL_KEY), "left")
        .fillna({"previous_mentions": 0})
        .select(
            *SIGNAL_KEY, "mentions", "sentiment_sum", "sentiment", "previous_mentions"
        )
    )


def refresh_portfolio_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the equity curves after new and restated closing prices, adding each date's ``previous_value``."""
    dataset = Dataset(spark, folder)
    work_dir = new_work_folder(spark, "refresh")
    price_table = upkeep.start_price_table(spark, work_dir, dataset.path("prices"))
    curve_table = curves.curve_table(spark, work_dir)
    refresh = partial(
        curves.refresh_curves,
        dataset.table("allocations"),
        price_table,
        curve_table,
        dataset.table("prices"),
    )
    refresh()
    previous_curves = curve_table.read().withColumnRenamed("value", "previous_value")
    upkeep.merge_prices(spark, dataset.path("price_downloads"), work_dir)
    refresh()
    return curve_table.read().join(previous_curves, curves.CURVE_KEY, "left")
