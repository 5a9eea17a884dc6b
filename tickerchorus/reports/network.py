"""Co-occurrence graph of tickers mentioned in the same comments."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerchorus.operators import graph
from tickerchorus.runtime import materialize
from tickerchorus.sources import schemas

# Ticker lists up to this length are exploded into pairs; longer lists are counted by matrix multiplication.
MAX_SHORT_LIST_LENGTH = 16
LISTS_PER_MATRIX = 2048

COOCCURRENCE_SCHEMA = schemas.schema(
    ticker_a=schemas.STRING, ticker_b=schemas.STRING, together=schemas.LONG
)


def count_cooccurrences(
    ticker_comments_df: DataFrame, max_explode_length: int = MAX_SHORT_LIST_LENGTH
) -> DataFrame:
    """Count the comments that mention both ``ticker_a`` and ``ticker_b`` (a <= b), as column ``together``.

    A self-pair holds the ticker's mention count. Comments with identical ticker lists are pre-aggregated.
    The result is exact for lists of any length, and is materialized.
    """
    ticker_lists_df = materialize(
        ticker_comments_df.groupBy("tickers").agg(F.count("*").alias("together"))
    )
    exploded_pairs_df = (
        ticker_lists_df.filter(F.size("tickers") <= max_explode_length)
        .select("*", F.posexplode("tickers").alias("index", "ticker_a"))
        .withColumn(
            "ticker_b",
            F.explode(F.slice("tickers", F.col("index") + 1, max_explode_length)),
        )
        .select("ticker_a", "ticker_b", "together")
    )
    partial_counts_df = exploded_pairs_df.unionByName(
        _count_pairs_by_matmul(
            ticker_lists_df.filter(F.size("tickers") > max_explode_length)
        )
    )
    return materialize(
        partial_counts_df.groupBy("ticker_a", "ticker_b").agg(
            F.sum("together").alias("together")
        )
    )


def _count_pairs_by_matmul(ticker_lists_df: DataFrame) -> DataFrame:
    """Count pairs by multiplying list-by-ticker incidence matrices, emitting one row per distinct pair per chunk."""

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), LISTS_PER_MATRIX):
                ticker_lists, frequencies = batch.slice(
                    offset, LISTS_PER_MATRIX
                ).columns
                symbols, codes = np.unique(
                    ticker_lists.flatten().to_numpy(zero_copy_only=False),
                    return_inverse=True,
                )
                symbols = pa.array(symbols, pa.string())
                frequencies = frequencies.to_numpy()
                matrix = np.zeros((len(ticker_lists), len(symbols)), dtype=bool)
                matrix[
                    np.repeat(
                        np.arange(len(ticker_lists)),
                        ticker_lists.value_lengths().to_numpy(),
                    ),
                    codes,
                ] = True
                codes_a, codes_b, pair_counts = [], [], []
                for code in range(len(symbols)):
                    has_ticker = matrix[:, code]
                    counts = frequencies[has_ticker] @ matrix[has_ticker, code:]
                    nonzero_indices = np.flatnonzero(counts)
                    codes_a.append(np.full(len(nonzero_indices), code))
                    codes_b.append(nonzero_indices + code)
                    pair_counts.append(counts[nonzero_indices])
                codes_a, codes_b, pair_counts = map(
                    np.concatenate, (codes_a, codes_b, pair_counts)
                )
                yield pa.record_batch(
                    [symbols.take(codes_a), symbols.take(codes_b), pair_counts],
                    COOCCURRENCE_SCHEMA.names,
                )

    return ticker_lists_df.select("tickers", "together").mapInArrow(
        count_pairs, COOCCURRENCE_SCHEMA
    )


def co_mentions(counts_df: DataFrame) -> DataFrame:
    """Return non-self pairs from :func:`count_cooccurrences` with per-ticker mentions and ``jaccard`` similarity."""
    mentions_df = _get_ticker_mentions(counts_df)
    union_size = F.col("mentions_a") + F.col("mentions_b") - F.col("together")
    return (
        counts_df.filter("ticker_a < ticker_b")
        .join(mentions_df.toDF("ticker_a", "mentions_a"), "ticker_a", "left")
        .join(mentions_df.toDF("ticker_b", "mentions_b"), "ticker_b", "left")
        .select("ticker_a", "ticker_b", "together", "mentions_a", "mentions_b")
        .withColumn("jaccard", F.col("together") / union_size)
    )


def ticker_centrality(counts_df: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute PageRank for each ticker that co-occurs with another, given :func:`count_cooccurrences` output."""
    edges_df = counts_df.filter("ticker_a < ticker_b").toDF("a", "b", "weight")
    return graph.centrality(edges_df, damping).withColumnRenamed("node", "ticker")


def ticker_baskets(
    counts_df: DataFrame, min_cooccurrences: int = 3, min_jaccard: float = 0.05
) -> DataFrame:
    """Find connected components of frequent pairs from :func:`count_cooccurrences`, labelled by their first ticker."""
    is_frequent_pair = (F.col("together") >= min_cooccurrences) & (
        F.col("jaccard") >= min_jaccard
    )
    edges_df = materialize(
        co_mentions(counts_df)
        .filter(is_frequent_pair)
        .select("ticker_a", "ticker_b")
        .toDF("a", "b")
    )
    components_df = graph.connected_components(edges_df).toDF("ticker", "basket")
    degrees_df = (
        graph.symmetrize_edges(edges_df).groupBy("node").count().toDF("ticker", "links")
    )
    return (
        _get_ticker_mentions(counts_df)
        .join(components_df, "ticker", "left")
        .join(degrees_df, "ticker", "left")
        .withColumn("basket", F.coalesce("basket", "ticker"))
        .select(
            "ticker",
            "basket",
            F.count("*").over(Window.partitionBy("basket")).alias("basket_size"),
            F.coalesce("links", F.lit(0)).alias("links"),
        )
    )


def _get_ticker_mentions(counts_df: DataFrame) -> DataFrame:
    return (
        counts_df.filter("ticker_a = ticker_b")
        .select("ticker_a", "together")
        .toDF("ticker", "mentions")
    )
