"""Community activity queries: trends, duplicate comments, co-mention graphs, and sketch- or sample-based estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerchorus.operators.comments import random_sample, filter_usable_comments
from tickerchorus.operators.sentiment import score_columns
from tickerchorus.plans.corpus import Corpus
from tickerchorus.reports import attention, estimates, network
from tickerchorus.runtime import materialize, new_work_folder
from tickerchorus.sources import schemas
from tickerchorus.sources.formats import read_parquet
from tickerchorus.sources.versions import publish_parquet


def trending_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each month's top 15 trending tickers across all communities, with their sentiment."""
    return attention.trending_tickers(Corpus(spark, folder).sums("valence"))


def mention_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each ticker's daily mentions with its trailing four-week baseline and flag spikes."""
    return attention.mention_spikes(Corpus(spark, folder).named())


def community_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each community's mentions and sentiment per ticker with those of all other communities."""
    return attention.community_divergence(materialize(Corpus(spark, folder).sums()))


def repeated_message_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much duplicate comment text inflates monthly scores."""
    return attention.repeated_message_effect(
        Corpus(spark, folder).scored("valence"), "compound"
    )


def author_level_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly sentiment with equal weight per author, to detect signals dominated by a few authors."""
    return attention.author_level_sentiment(
        Corpus(spark, folder).scored("valence"), "compound"
    )


def ticker_co_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tickers that co-occur in comments and therefore share sentiment scores."""
    return network.co_mentions(
        network.count_cooccurrences(Corpus(spark, folder).named())
    )


def ticker_centrality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each ticker's centrality in the co-mention graph."""
    return network.ticker_centrality(
        network.count_cooccurrences(Corpus(spark, folder).named())
    )


def ticker_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Group frequently co-mentioned tickers into baskets that are effectively a single exposure."""
    return network.ticker_baskets(
        network.count_cooccurrences(Corpus(spark, folder).named())
    )


def approx_ticker_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct authors per ticker, monthly and overall, from persisted monthly sketches."""
    sketch_path = publish_parquet(
        estimates.build_author_sketches(Corpus(spark, folder).named()),
        new_work_folder(spark, "reach"),
    )
    return estimates.estimate_reach_by_period(
        read_parquet(spark, sketch_path, schemas.AUTHOR_SKETCHES)
    )


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate sentiment quantiles per model and ticker, to distinguish polarized from neutral sentiment."""
    return estimates.score_quantiles(Corpus(spark, folder).scored(), score_columns())


def sampled_signal_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each ticker's mentions and dictionary sentiment in the full archive from a 7% sample."""
    corpus = Corpus(spark, folder)
    sample = random_sample(filter_usable_comments(corpus.table("comments")))
    return estimates.estimate_totals_from_sample(
        corpus.scorer("dictionary")(sample), "normalized_sentiment_score"
    )


def sample_pick_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how often each dictionary pick is reselected across 20 different 7% samples."""
    return estimates.pick_stability(
        Corpus(spark, folder).scored("dictionary"), "normalized_sentiment_score"
    )
