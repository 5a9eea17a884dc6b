"""Strategy evaluation queries: parameter sweeps and tests of signals against forward returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerchorus.operators.backtest import Backtest
from tickerchorus.operators.comments import CommentSelection, select_comments
from tickerchorus.operators.sentiment import score_columns
from tickerchorus.operators.signals import (
    filter_eligible_signals,
    aggregate_monthly_sums,
    select_top_signals,
)
from tickerchorus.operators.weights import with_smoothed_weights
from tickerchorus.plans.corpus import Corpus
from tickerchorus.reports import experiments, luck, performance, predictiveness
from tickerchorus.runtime import materialize


def study_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Build the study's results table: return per model and subreddit, and excess return over each benchmark."""
    corpus = Corpus(spark, folder)
    scored_df = corpus.scorer()(
        select_comments(corpus.usable(), CommentSelection(fraction=1.0))
    )
    weights_df = with_smoothed_weights(
        select_top_signals(
            filter_eligible_signals(aggregate_monthly_sums(scored_df, score_columns()))
        )
    )
    return performance.return_summary(
        Backtest(materialize(weights_df), corpus.table("prices")),
        corpus.table("prices"),
    )


def smoothing_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compare portfolio concentration and return across smoothing factors."""
    corpus = Corpus(spark, folder)
    return experiments.smoothing_sweep(corpus.picks(), corpus.table("prices"))


def selection_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compare returns across mention thresholds and portfolio sizes."""
    corpus = Corpus(spark, folder)
    return experiments.selection_sweep(corpus.sums(), corpus.table("prices"))


def ranking_rule_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compare returns when tickers are ranked by mentions, by sentiment or by their product."""
    corpus = Corpus(spark, folder)
    return experiments.ranking_rule_returns(
        filter_eligible_signals(corpus.sums("valence")), corpus.table("prices")
    )


def lookahead_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how look-ahead bias in the eligibility filter affects picks and returns."""
    corpus = Corpus(spark, folder)
    return experiments.lookahead_bias(
        materialize(corpus.sums()), corpus.table("prices")
    )


def signal_return_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate monthly ticker scores with next-month returns."""
    corpus = Corpus(spark, folder)
    return predictiveness.signal_return_correlation(
        corpus.sums(), corpus.table("prices")
    )


def mention_forward_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute forward returns over the five trading days after positive, neutral and negative comments."""
    corpus = Corpus(spark, folder)
    return predictiveness.mention_forward_returns(
        corpus.scored(), score_columns(), corpus.table("prices")
    )


def walk_forward_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute returns per subreddit, selecting each month's model and smoothing factor from past results only."""
    corpus = Corpus(spark, folder)
    picks_df = select_top_signals(
        filter_eligible_signals(corpus.sums(), point_in_time=True)
    )
    return experiments.walk_forward_returns(picks_df, corpus.table("prices"))


def random_pick_test(spark: SparkSession, folder: str) -> DataFrame:
    """Test whether each portfolio outperforms the same weights on random tickers mentioned in its subreddit."""
    corpus = Corpus(spark, folder)
    sums_df = materialize(corpus.sums())
    return luck.random_pick_test(
        sums_df,
        with_smoothed_weights(select_top_signals(filter_eligible_signals(sums_df))),
        corpus.table("prices"),
    )
