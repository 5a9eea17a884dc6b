"""Queries that train a model and return its predictions, or evaluate rule-based models against manual labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerchorus.jobs.stages import SymbolFiles
from tickerchorus.jobs.stance import score_by_stance
from tickerchorus.learning import clusters, forecast, sarcasm, stance, symbol_sense
from tickerchorus.operators.comments import filter_usable_comments
from tickerchorus.operators.symbols import get_excluded_listings
from tickerchorus.plans.corpus import Corpus
from tickerchorus.reports import accuracy
from tickerchorus.runtime import new_work_folder
from tickerchorus.sources.formats import read_parquet
from tickerchorus.sources.versions import publish_parquet


def stance_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each comment's stance with a model trained on manual labels to capture forum slang."""
    corpus = Corpus(spark, folder)
    return stance.train_and_predict_stance(
        corpus.usable(), corpus.table("annotations"), new_work_folder(spark, "stance")
    )


def sarcasm_aware_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Correct each comment's valence score for sarcasm and in-jokes learned from manual labels."""
    corpus = Corpus(spark, folder)
    return sarcasm.correct_scores(
        corpus.usable(),
        corpus.table("annotations"),
        corpus.table("valence_lexicon"),
        new_work_folder(spark, "sarcasm"),
    )


def symbol_sense_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict whether each occurrence of a listed but excluded symbol refers to the stock."""
    corpus = Corpus(spark, folder)
    ambiguous_tickers = get_excluded_listings(
        corpus.table("listings"), corpus.table("excluded_symbols")
    )
    return symbol_sense.learn_symbol_sense(
        corpus.usable(),
        ambiguous_tickers,
        corpus.table("annotations"),
        new_work_folder(spark, "sense"),
    )


def learned_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    """Learn words that indicate bullish or bearish stance and publish them as valence lexicon candidates."""
    read_table = Corpus(spark, folder).table
    words = stance.learn_lexicon(
        filter_usable_comments(read_table("comments")),
        read_table("annotations"),
        read_table("valence_lexicon"),
    )
    return read_parquet(
        spark, publish_parquet(words, new_work_folder(spark, "lexicon")), words.schema
    )


def return_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each ticker's price growth for the next month from its mentions and the three sentiment scores."""
    corpus = Corpus(spark, folder)
    return forecast.forecast_growth(
        corpus.sums(), corpus.table("prices"), new_work_folder(spark, "forecast")
    )


def community_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group communities into eight clusters by ticker mentions, to help select diverse forums for a study."""
    return clusters.cluster_communities(
        Corpus(spark, folder).named(), new_work_folder(spark, "clusters")
    )


def stance_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Build the monthly panel and picks from predicted stance, for comparison with the three lexicon models."""
    get_path = Corpus(spark, folder).path
    symbols = SymbolFiles([get_path("listings")], get_path("excluded_symbols"))
    return score_by_stance(
        spark,
        get_path("comments"),
        get_path("annotations"),
        symbols,
        new_work_folder(spark, "stance"),
    )


def scorer_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each lexicon model's stance accuracy against manual labels, per community."""
    corpus = Corpus(spark, folder)
    comments = filter_usable_comments(corpus.table("comments"))
    return accuracy.scorer_accuracy(
        comments, corpus.table("annotations"), corpus.lexicons()
    )


def ticker_detection_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Measure ticker detection precision and recall, and the true mentions lost to the exclusion list."""
    corpus = Corpus(spark, folder)
    comments = filter_usable_comments(corpus.table("comments"))
    excluded = corpus.table("excluded_symbols")
    return accuracy.ticker_detection_accuracy(
        comments, corpus.table("annotations"), corpus.universe(), excluded
    )
