"""Queries that build monthly panels, picks and weights from comments, or run the study end to end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerchorus.jobs import stages
from tickerchorus.jobs.study import StudyConfig, run_study
from tickerchorus.operators import signals
from tickerchorus.operators.comments import CommentSelection
from tickerchorus.plans.corpus import Corpus
from tickerchorus.reports import agreement
from tickerchorus.runtime import materialize, new_work_folder
from tickerchorus.sources import schemas
from tickerchorus.sources.dataset import LEXICON_TABLES
from tickerchorus.sources.model_files import write_model_outputs, read_model_outputs


def monthly_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Return unfiltered mentions and sentiment per model, community, month and ticker."""
    panel = signals.with_sentiment(Corpus(spark, folder).sums())
    return panel.select(
        "model", *signals.SIGNAL_KEY, "mentions", "sentiment_sum", "sentiment"
    )


def ticker_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ticker's community and overall totals, with an eligibility flag."""
    return signals.compute_ticker_totals(materialize(Corpus(spark, folder).sums()))


def supplied_score_signals(
    spark: SparkSession, folder: str, score_column: str = "score"
) -> DataFrame:
    """Build the eligible signal panel from an existing numeric comment column, by default the vote score."""
    sums = signals.aggregate_monthly_sums(
        Corpus(spark, folder).named(), {"supplied": score_column}
    )
    return signals.build_signal_panel(materialize(sums)).drop("model")


def top_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model's top 15 tickers per community and month, as published by the ranking stage."""
    return read_model_outputs(
        spark,
        _run_ranking_stage(spark, folder, new_work_folder(spark, "picks")),
        schemas.PICKS,
    )


def portfolio_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model's smoothed monthly weights, as published by the weighting stage."""
    work_dir = new_work_folder(spark, "weights")
    return read_model_outputs(
        spark,
        stages.weigh(
            spark, _run_ranking_stage(spark, folder, work_dir), f"{work_dir}/weights"
        ),
        schemas.WEIGHTS,
    )


def comments_to_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full study without sampling and return each model's equity curves alongside the benchmarks."""
    get_path = Corpus(spark, folder).path
    config = StudyConfig(
        archive=get_path("comments"),
        symbols=stages.SymbolFiles(
            [get_path("listings")], get_path("excluded_symbols")
        ),
        lexicons={model: get_path(table) for model, table in LEXICON_TABLES.items()},
        prices=get_path("prices"),
        selection=CommentSelection(fraction=1.0),
    )
    return read_model_outputs(
        spark,
        run_study(spark, config, new_work_folder(spark, "study")),
        schemas.COMPARISON,
    )


def point_in_time_picks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each month's top 15 tickers, with eligibility based only on comments up to that month."""
    picks = signals.select_top_signals(
        signals.filter_eligible_signals(
            Corpus(spark, folder).sums(), point_in_time=True
        )
    )
    return picks.select(
        "model",
        *signals.SIGNAL_KEY,
        "rank",
        signals.SIGNAL_SCORE,
        F.col("total_mentions_sub").alias("mentions_to_date"),
        F.col("total_sentiment_sub").alias("sentiment_to_date"),
    )


def model_pick_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shared and exclusive picks for each pair of models, per community and month."""
    return agreement.pick_overlap(Corpus(spark, folder).picks())


def _run_ranking_stage(spark: SparkSession, folder: str, work: str) -> str:
    panel = signals.build_signal_panel(materialize(Corpus(spark, folder).sums()))
    return stages.rank(
        spark,
        write_model_outputs(panel, f"{work}/panels", schemas.PANEL),
        f"{work}/picks",
    )
