"""Scoring and ranking stages that use a trained stance classifier instead of a lexicon."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerchorus import defaults
from tickerchorus.jobs.stages import SymbolFiles
from tickerchorus.learning.stance import score_stance, train_stance
from tickerchorus.operators import signals
from tickerchorus.operators.comments import is_usable
from tickerchorus.operators.symbols import TickerFinder
from tickerchorus.runtime import run_concurrently, materialize
from tickerchorus.sources import inputs, schemas
from tickerchorus.sources.model_files import (
    publish_model,
    write_model_outputs,
    read_model_outputs,
)
from tickerchorus.sources.versions import get_current_version

MODEL = "stance"


def score_by_stance(
    spark: SparkSession,
    comments: str,
    annotations: str,
    symbols: SymbolFiles,
    output: str,
    *,
    min_mentions: int = defaults.MIN_MENTIONS,
    top_k: int = defaults.TOP_K,
) -> DataFrame:
    """Train a stance classifier on manual labels and publish its panel and picks alongside other models'.

    ``output`` may be a study's folder: the classifier is saved to ``stance``, and the model of that name is added or
    replaced in ``panels`` and ``picks``. Mentions are scored by the comment's predicted stance, never its label.
    Returns the full panel with each row's score, ``eligible`` flag and, if picked, ``rank``.
    """
    comments_df = inputs.read_records(spark, comments, schemas.EXTRACT)
    labels_df = inputs.read_records(spark, annotations, schemas.ANNOTATIONS)
    train_stance(comments_df.filter(is_usable()), labels_df, f"{output}/{MODEL}")
    ticker_comments_df = TickerFinder(symbols.universe(spark))(
        inputs.rebalance_records(comments_df, comments).filter(is_usable())
    )
    monthly_sums_df = materialize(
        signals.aggregate_monthly_sums(
            score_stance(ticker_comments_df, f"{output}/{MODEL}"), {MODEL: "predicted"}
        )
    )
    totals_df = signals.with_community_totals(monthly_sums_df).join(
        signals.compute_overall_totals(monthly_sums_df), ["model", "ticker"]
    )
    panel_df = materialize(
        signals.with_sentiment(totals_df).withColumn(
            "eligible", signals.is_eligible(min_mentions)
        )
    )
    picks_df = signals.select_top_signals(panel_df.filter("eligible"), top_k).select(
        "model", *schemas.PICKS.names
    )
    run_concurrently(
        spark,
        partial(
            publish_model,
            panel_df.filter("eligible"),
            f"{output}/panels",
            MODEL,
            schemas.PANEL,
        ),
        partial(_publish_merged_picks, picks_df, f"{output}/picks"),
    )
    ranked_df = panel_df.join(
        picks_df.select(*signals.SIGNAL_KEY, "rank"), list(signals.SIGNAL_KEY), "left"
    )
    return ranked_df.select(
        *schemas.PANEL.names,
        signals.signal_score().alias(signals.SIGNAL_SCORE),
        "eligible",
        "rank",
    )


def _publish_merged_picks(picks: DataFrame, folder: str) -> None:
    """Publish the stance picks with the other models' existing picks, since all models share one version."""
    if current_version := get_current_version(picks.sparkSession, folder):
        other_picks_df = read_model_outputs(
            picks.sparkSession, current_version.path, schemas.PICKS
        ).filter(F.col("model") != MODEL)
        picks = picks.unionByName(other_picks_df)
    write_model_outputs(picks, folder, schemas.PICKS)
