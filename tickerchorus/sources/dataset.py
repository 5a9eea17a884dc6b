"""Access to input tables stored in a folder as ``NAME.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickerchorus.runtime import rebalance_if_skewed
from tickerchorus.sources import schemas
from tickerchorus.sources.inputs import stream_records

TABLES = {
    "comments": schemas.COMMENTS,
    "archive_lines": schemas.ARCHIVE_LINES,
    "annotations": schemas.ANNOTATIONS,
    "listings": schemas.LISTINGS,
    "excluded_symbols": schemas.EXCLUDED_SYMBOLS,
    "tone_dictionary": schemas.TONE_DICTIONARY,
    "valence_lexicon": schemas.VALENCE_LEXICON,
    "polarity_lexicon": schemas.POLARITY_LEXICON,
    "allocations": schemas.ALLOCATIONS,
    "prices": schemas.PRICES,
    "price_downloads": schemas.PRICE_DOWNLOADS,
}

LEXICON_TABLES = {
    "dictionary": "tone_dictionary",
    "valence": "valence_lexicon",
    "polarity": "polarity_lexicon",
}


@dataclass(frozen=True)
class Dataset:
    """The input tables in ``folder``, each stored as a Parquet file or a folder of Parquet files."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        """Return the table's storage path."""
        return f"{str(self.folder).rstrip('/')}/{table_name}.parquet"

    def table(self, table_name: str) -> DataFrame:
        """Read a table using its declared schema."""
        return self.spark.read.schema(TABLES[table_name]).parquet(self.path(table_name))

    def stream(self, table_name: str) -> DataFrame:
        """Read a table as a file stream, repartitioning it if the existing files are skewed."""
        return rebalance_if_skewed(
            stream_records(self.spark, self.path(table_name), TABLES[table_name]),
            like=self.table(table_name),
        )
