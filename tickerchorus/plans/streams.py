"""Queries that run a streaming job until all available input is processed, then return its stored output."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickerchorus.operators.comments import filter_usable_comments
from tickerchorus.operators.sentiment import MODELS
from tickerchorus.plans.corpus import Corpus
from tickerchorus.runtime import new_work_folder
from tickerchorus.streaming import buzz, extract, prices, signals
from tickerchorus.streaming.running import start_annotated_job, await_queries


def stream_comment_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Stream archive lines into a cleaned, deduplicated comment extract."""
    work_dir = new_work_folder(spark, "extract")
    await_queries(
        extract.start_comment_extract(
            Corpus(spark, folder).stream("archive_lines"), work_dir
        )
    )
    return extract.read_comment_extract(spark, work_dir)


def stream_monthly_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the dictionary model's monthly panel from the comment stream."""
    work_dir = _run_comment_stream(
        Corpus(spark, folder), signals.start_monthly_sentiment, "dictionary"
    )
    return signals.read_monthly_sentiment(spark, work_dir)


def stream_portfolio_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Update the dictionary model's picks and weights from the comment stream."""
    work_dir = _run_comment_stream(
        Corpus(spark, folder), signals.start_portfolio_weights, "dictionary"
    )
    return signals.read_portfolio_weights(spark, work_dir)


def stream_sliding_buzz(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each ticker's mentions and sentiment over 24-hour windows that slide every six hours."""
    return buzz.read_sliding_buzz(
        spark,
        _run_comment_stream(Corpus(spark, folder), buzz.start_sliding_buzz, "valence"),
    )


def stream_ticker_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize mentions into bursts per community and ticker, using a one-hour inactivity gap."""
    return buzz.read_ticker_bursts(
        spark, _run_comment_stream(Corpus(spark, folder), buzz.start_ticker_bursts)
    )


def stream_latest_closes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ticker's latest closing price from a stream of out-of-order downloads."""
    work_dir = new_work_folder(spark, "closes")
    await_queries(
        prices.start_latest_closes(
            Corpus(spark, folder).stream("price_downloads"), work_dir
        )
    )
    return prices.read_latest_closes(spark, work_dir)


def _run_comment_stream(
    corpus: Corpus, start_job: Callable, model: str | None = None
) -> str:
    """Run a streaming job on the usable comments, scored by ``model`` if given, and return its work directory."""
    work_dir = new_work_folder(corpus.spark, "stream")
    annotate = corpus.scorer(model) if model else corpus.finder()
    if model:
        start_job = partial(start_job, score=MODELS[model].score_column)
    await_queries(
        start_annotated_job(
            filter_usable_comments(corpus.stream("comments")),
            annotate,
            start_job,
            work_dir,
        )
    )
    return work_dir
