"""Evaluation of the sentiment lexicons and ticker detection against manual labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerchorus.learning.labels import STANCES, sense_labels, stance_labels
from tickerchorus.operators.sentiment import model_scores, score_columns, score_comments
from tickerchorus.operators.symbols import TickerFinder
from tickerchorus.runtime import materialize


def scorer_accuracy(
    comments_df: DataFrame, annotations_df: DataFrame, lexicons: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute precision and recall of the score's sign per model, subreddit and stance, scoring only labelled text."""
    labelled_df = comments_df.select("comment_id", "subreddit", "body").join(
        stance_labels(annotations_df), "comment_id"
    )
    scores_df = model_scores(
        score_comments(labelled_df.distinct(), lexicons), score_columns(lexicons)
    )

    def build_stance_counts(stance: int) -> Column:
        is_actual = F.col("label") == stance
        is_predicted = F.signum("sentiment") == stance
        conditions = {
            "labelled": is_actual,
            "called": is_predicted,
            "correct": is_actual & is_predicted,
        }
        return F.struct(
            F.lit(stance).alias("stance"),
            *(F.count_if(cond).alias(name) for name, cond in conditions.items()),
        )

    counts_df = scores_df.groupBy("model", "subreddit").agg(
        F.array(*map(build_stance_counts, STANCES)).alias("stances")
    )
    return _with_precision_recall(
        counts_df.select("model", "subreddit", F.inline("stances")),
        "called",
        "labelled",
    )


def ticker_detection_accuracy(
    comments_df: DataFrame,
    annotations_df: DataFrame,
    universe_df: DataFrame,
    excluded_df: DataFrame,
) -> DataFrame:
    """Compute ticker detection precision and recall per labelled symbol, plus an overall row with a null symbol.

    ``hidden`` counts the true stock mentions suppressed by the exclusion list.
    """
    labelled_df = (
        comments_df.select("comment_id", "body")
        .join(sense_labels(annotations_df), "comment_id")
        .distinct()
    )
    detections_df = TickerFinder(universe_df).occurrences(labelled_df, F.col("body"))
    exclusion_flags_df = excluded_df.select(
        F.col("ticker").alias("symbol"), F.lit(True).alias("excluded")
    ).distinct()
    is_stock = F.col("label")
    is_detected = F.array_contains("tickers", F.col("symbol"))
    conditions = {
        "cases": F.lit(True),
        "stock_uses": is_stock,
        "detected": is_detected,
        "correct": is_stock & is_detected,
        "hidden": is_stock & F.col("excluded"),
    }
    by_symbol = detections_df.join(exclusion_flags_df, "symbol", "left").groupBy(
        "symbol"
    )
    counts_df = materialize(
        by_symbol.agg(
            *(F.count_if(cond).alias(name) for name, cond in conditions.items())
        )
    )
    totals_df = counts_df.agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in conditions)
    )
    return _with_precision_recall(
        counts_df.unionByName(totals_df, allowMissingColumns=True),
        "detected",
        "stock_uses",
    )


def _with_precision_recall(
    counts_df: DataFrame, predicted_col: str, actual_col: str
) -> DataFrame:
    metrics = {
        "precision": F.try_divide("correct", predicted_col),
        "recall": F.try_divide("correct", actual_col),
    }
    return counts_df.withColumns(metrics)
