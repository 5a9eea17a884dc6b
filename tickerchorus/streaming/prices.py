"""Maintain the latest closing price for each ticker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickerchorus.operators.merges import QUOTE_PRECEDENCE, deduplicate_quotes
from tickerchorus.operators.prices import get_usable_quotes
from tickerchorus.sources import schemas
from tickerchorus.sources.keyed_table import KeyedTable
from tickerchorus.streaming.running import start


def start_latest_closes(
    downloads: DataFrame, folder: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Upsert the highest-precedence quote for each ticker's latest date, even if downloads arrive out of order."""
    spark = downloads.sparkSession
    latest_df = deduplicate_quotes(
        get_usable_quotes(downloads), ["ticker"], ("date", *QUOTE_PRECEDENCE)
    )
    writer = latest_df.writeStream.outputMode("update").foreachBatch(
        _close_table(spark, folder).upsert
    )
    return [start(spark, writer, f"{folder}/checkpoint", interval)]


def read_latest_closes(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per ticker with its latest closing price."""
    return _close_table(spark, folder).read()


def _close_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{folder}/closes", schemas.QUOTES, ["ticker"], keep_history=False
    )
