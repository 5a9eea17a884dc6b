"""Build the universe of valid tickers and extract ticker mentions from comments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerchorus.functions import text
from tickerchorus.operators.lookup import WordLookup


def clean_listed_symbols(listings: DataFrame) -> DataFrame:
    """Normalize listed symbols into a ``ticker`` column and drop blank values."""
    return listings.withColumn("ticker", text.normalize_symbol(F.col("symbol"))).filter(
        F.col("ticker") != ""
    )


def symbol_universe(listings: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return one row per listed ticker that is not excluded, with the ``exchanges`` that list it."""
    return (
        clean_listed_symbols(listings)
        .join(excluded, "ticker", "left_anti")
        .groupBy("ticker")
        .agg(F.sort_array(F.collect_set("exchange")).alias("exchanges"))
    )


def get_excluded_listings(listings: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the distinct listed tickers that are on the exclusion list."""
    return (
        clean_listed_symbols(listings)
        .join(excluded, "ticker", "left_semi")
        .select("ticker")
        .distinct()
    )


class TickerFinder:
    """Matches comment bodies against a ticker universe, which must have one row per ``ticker``."""

    def __init__(self, universe: DataFrame):
        matchable_tickers = universe.filter(
            text.is_full_match(F.col("ticker"), text.standalone_pattern())
        )
        self._table = WordLookup(
            matchable_tickers.select(F.col("ticker").alias("word"), "ticker")
        )

    def occurrences(self, comments: DataFrame, body: Column) -> DataFrame:
        """Add a ``tickers`` array of every valid ticker occurrence in ``body``, keeping rows with no match."""
        return self._table.with_listed(
            comments, text.extract_symbol_candidates(body), "tickers"
        )

    def __call__(self, comments: DataFrame) -> DataFrame:
        """Keep the comments that mention a ticker, with the distinct ``tickers`` in ascending order."""
        # Drop rows with explode: a filter would be pushed below the projection and search every body twice.
        tickers = F.when(
            F.size("tickers") > 0, F.array(F.sort_array(F.array_distinct("tickers")))
        )
        return self.occurrences(comments, F.col("body")).withColumn(
            "tickers", F.explode(tickers)
        )


def comments_with_tickers(comments: DataFrame, universe: DataFrame) -> DataFrame:
    """Keep the comments that mention a ticker in ``universe`` and list the matches in ``tickers``."""
    return TickerFinder(universe)(comments)


def explode_mentions(comments: DataFrame) -> DataFrame:
    """Explode ``tickers`` into one row per comment and ``ticker``, preserving all other columns."""
    return comments.withColumn("ticker", F.explode("tickers")).drop("tickers")
