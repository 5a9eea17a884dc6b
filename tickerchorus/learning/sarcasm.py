"""Correct lexicon-based sentiment scores for sarcasm and other non-literal language."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerchorus import defaults
from tickerchorus.functions.arrays import evaluate_once
from tickerchorus.functions.dates import Month, in_or_after_month
from tickerchorus.learning.classifier import TermClassifier
from tickerchorus.learning.evaluation import rate
from tickerchorus.learning.labels import STANCES, stance_labels
from tickerchorus.learning.stance import deduplicate_by_comment, with_stance_terms
from tickerchorus.operators.sentiment import Scorer
from tickerchorus.runtime import materialize


def correct_scores(
    usable_df: DataFrame,
    annotations_df: DataFrame,
    valence_lexicon_df: DataFrame,
    folder: str,
    holdout_start: Month = defaults.HOLDOUT_START_MONTH,
) -> DataFrame:
    """Train a model to correct valence scores, and return each comment's original and corrected score.

    Sarcasm is not labelled directly, but appears as a manual label that contradicts the lexicon. The
    features therefore include the lexicon's polarity, and each term both alone and crossed with that
    polarity, so that a cue such as "yeah right" can flip sentiment in either direction.

    A score is overridden only when another stance has a probability above 0.5. ``reading`` is one of:
    ``literal`` (unchanged), ``ironic`` (sign reversed), ``slang`` (an opinion the lexicon missed) or ``idle``
    (sentiment words without an opinion). The report in ``folder`` compares both scores on held-out labels.
    """
    classifier = TermClassifier(usable_df.sparkSession, folder, STANCES)
    scorer = Scorer({"valence": valence_lexicon_df})
    labels_df = stance_labels(annotations_df)
    comments_df = usable_df.select(
        "comment_id", "body", in_or_after_month(holdout_start).alias("held_out")
    )
    examples_df = materialize(
        deduplicate_by_comment(
            _with_sarcasm_terms(scorer(comments_df.join(labels_df, "comment_id"))).drop(
                "body"
            )
        )
    )
    classifier.train(examples_df.filter("not held_out"), penalty=6.0)
    classifier.report(
        _apply_corrections(classifier.predict(examples_df.filter("held_out"))),
        rate(F.col("verdict") == F.col("label")).alias("lexicon_accuracy"),
    )
    output_cols = ["held_out", "compound", "reading", "corrected_score"]
    corrected_df = _apply_corrections(
        classifier.predict(_with_sarcasm_terms(scorer(comments_df)))
    ).select("comment_id", *output_cols)
    return (
        deduplicate_by_comment(corrected_df)
        .join(labels_df, "comment_id", "left")
        .select("comment_id", "label", *output_cols)
    )


def _with_sarcasm_terms(scored_df: DataFrame) -> DataFrame:
    strength_term = F.concat(
        F.lit("strength:"), F.rint(F.col("compound") * 3).cast("int")
    )

    def build_terms(polarity_term: Column) -> Column:
        return F.concat(
            F.array(polarity_term, strength_term),
            "terms",
            F.transform("terms", lambda term: F.concat(polarity_term, term)),
        )

    return (
        with_stance_terms(scored_df)
        .withColumn("verdict", F.signum("compound").cast("int"))
        .withColumn(
            "terms",
            evaluate_once(
                F.concat(F.lit("verdict "), "verdict", F.lit(":")), build_terms
            ),
        )
    )


def _apply_corrections(predictions_df: DataFrame) -> DataFrame:
    polarity = F.col("verdict")
    predicted = F.col("predicted")
    confidence = F.array_max("probabilities")
    correction_type = (
        F.when(predicted == polarity, "literal")
        .when(polarity == 0, "slang")
        .when(predicted == 0, "idle")
    )
    return predictions_df.withColumn(
        "predicted", F.when(confidence > 0.5, predicted).otherwise(polarity)
    ).withColumns(
        {
            "reading": correction_type.otherwise("ironic"),
            "corrected_score": F.when(
                predicted == polarity, F.col("compound")
            ).otherwise(predicted * confidence),
        }
    )
