"""Comment-level and mention-level queries, plus word count reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerchorus.operators.comments import keyed_sample, filter_usable_comments
from tickerchorus.operators.sentiment import model_scores, score_columns, score_comments
from tickerchorus.operators.sentiment.valence import ValenceModel
from tickerchorus.operators.symbols import explode_mentions
from tickerchorus.plans.corpus import Corpus
from tickerchorus.reports import agreement, quality, vocabulary
from tickerchorus.runtime import rebalance_if_skewed

COMMENT_KEY_COLUMNS = ("comment_id", "subreddit", "year", "month")


def clean_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the usable comments across all subreddits and months, the base input for all text jobs."""
    usable_df = filter_usable_comments(Corpus(spark, folder).table("comments"))
    return usable_df.select(
        *COMMENT_KEY_COLUMNS, "author", "body", "score", "created_at"
    )


def keyed_comment_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic 7% sample of usable comments, stable under repartitioning, reordering and appends."""
    return keyed_sample(clean_comments(spark, folder)).select(
        *COMMENT_KEY_COLUMNS, "body", "score"
    )


def comment_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the comments that mention a valid ticker, each with a sorted array of its tickers."""
    return (
        Corpus(spark, folder)
        .named()
        .select(*COMMENT_KEY_COLUMNS, "author", "created_at", "tickers")
    )


def dictionary_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return positive and negative finance dictionary match counts and the normalized score per usable comment."""
    scored_df = _score_usable_comments(Corpus(spark, folder), "dictionary")
    return scored_df.select(
        "comment_id", "positive", "negative", "normalized_sentiment_score"
    )


def valence_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each usable comment with the rule-based valence model for social media text."""
    scored_df = _score_usable_comments(Corpus(spark, folder), "valence")
    return scored_df.select(
        "comment_id", F.col("valence_hits").alias("hits"), "compound"
    )


def valence_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Return each usable comment's positive, neutral and negative shares to distinguish mixed from neutral text."""
    corpus = Corpus(spark, folder)
    scored_df = score_comments(
        corpus.usable(), {ValenceModel(shares=True): corpus.table("valence_lexicon")}
    )
    return scored_df.select("comment_id", "pos", "neu", "neg", "compound")


def polarity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean word polarity of each usable comment."""
    scored_df = _score_usable_comments(Corpus(spark, folder), "polarity")
    return scored_df.select(
        "comment_id", F.col("polarity_hits").alias("hits"), "polarity_score"
    )


def scored_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per comment, ticker and model, with the comment-level sentiment score."""
    mentions_df = explode_mentions(
        model_scores(Corpus(spark, folder).scored(), score_columns())
    )
    return mentions_df.select(
        "model", *COMMENT_KEY_COLUMNS, "created_at", "ticker", "sentiment"
    )


def symbol_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Count ticker-like tokens to show which ones the symbol lists accept or miss."""
    corpus = Corpus(spark, folder)
    return vocabulary.symbol_candidates(
        corpus.usable(), corpus.universe(), corpus.table("excluded_symbols")
    )


def ambiguous_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize how each ticker is written to identify candidates for the exclusion list."""
    corpus = Corpus(spark, folder)
    return vocabulary.ambiguous_symbols(corpus.usable(), corpus.universe())


def dictionary_word_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Report which dictionary words drive the scores and the matches each gains or loses through stemming."""
    corpus = Corpus(spark, folder)
    return vocabulary.dictionary_word_hits(
        corpus.usable(), corpus.table("tone_dictionary")
    )


def lexicon_blind_spots(spark: SparkSession, folder: str) -> DataFrame:
    """Return each subreddit's characteristic out-of-vocabulary words in comments that mention a ticker."""
    corpus = Corpus(spark, folder)
    return vocabulary.top_unknown_words(
        corpus.named(), vocabulary.get_known_words(corpus.lexicons(), corpus.universe())
    )


def lexicon_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report each model's coverage of ticker-mentioning comments and their authors, per subreddit."""
    return agreement.lexicon_coverage(Corpus(spark, folder).scored(), score_columns())


def model_score_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure pairwise model agreement on comment scores per subreddit."""
    return agreement.score_agreement(Corpus(spark, folder).scored(), score_columns())


def archive_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count archive rows per subreddit and month by outcome: a drop reason or a ticker match."""
    corpus = Corpus(spark, folder)
    return quality.archive_funnel(
        rebalance_if_skewed(corpus.table("comments")), corpus.universe()
    )


def time_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether comments are keyed by their creation month and were collected in time to trade on."""
    return quality.time_key_audit(
        filter_usable_comments(Corpus(spark, folder).table("comments"))
    )


def _score_usable_comments(corpus: Corpus, model: str) -> DataFrame:
    return score_comments(corpus.usable(), corpus.lexicons(model))
