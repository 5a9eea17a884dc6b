"""Learn from manual labels to classify comments, including slang, as bullish, neutral or bearish."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerchorus import defaults
from tickerchorus.functions import text
from tickerchorus.functions.dates import Month, in_or_after_month
from tickerchorus.learning.classifier import TermClassifier
from tickerchorus.learning.labels import STANCES, stance_labels
from tickerchorus.runtime import materialize

_TERM_PATTERN = r"[\p{L}']+|\p{So}"
# A negator, and up to three words in its scope.
_NEGATION_PATTERN = (
    r"(?=[nwhc])(?:\b(?:not|no|never|without|hardly|cannot)|n't)((?: [\p{L}']+){1,3})"
)
_CONTRAST_WORDS = ("but", "however", "yet")
# The start of a sentence, up to a contrast word.
_CONCESSION_PATTERN = rf"(?<![^.!?\n])([^.!?\n]*?) (?:{'|'.join(_CONTRAST_WORDS)})\b"


def with_stance_terms(comments_df: DataFrame) -> DataFrame:
    """Add ``terms``: the body's words and emoji, prefixed when negated or before a contrast word such as "but"."""
    full_text = F.col("_whole")
    asserted_text = F.col("_asserted")
    has_contrast = reduce(or_, (full_text.contains(word) for word in _CONTRAST_WORDS))

    def tokenize_with_prefix(prefix: str, spans: Column) -> Column:
        return F.transform(
            text.find_all(F.array_join(spans, " "), _TERM_PATTERN),
            lambda term: F.concat(F.lit(prefix), term),
        )

    terms = F.concat(
        text.find_all(
            F.regexp_replace(asserted_text, _NEGATION_PATTERN, " not "), _TERM_PATTERN
        ),
        tokenize_with_prefix(
            "negated:", text.find_all(asserted_text, _NEGATION_PATTERN, 1)
        ),
        F.when(
            has_contrast,
            tokenize_with_prefix(
                "conceded:", text.find_all(full_text, _CONCESSION_PATTERN, 1)
            ),
        ).otherwise(F.array()),
    )
    return (
        comments_df.withColumn(
            "_whole",
            F.lower(
                F.replace("body", F.lit("\N{RIGHT SINGLE QUOTATION MARK}"), F.lit("'"))
            ),
        )
        .withColumn(
            "_asserted",
            F.when(
                has_contrast, F.regexp_replace(full_text, _CONCESSION_PATTERN, " but")
            ).otherwise(full_text),
        )
        .select(*comments_df.columns, terms.alias("terms"))
    )


def deduplicate_by_comment(df: DataFrame) -> DataFrame:
    """Keep one row per ``comment_id``."""
    return df.dropDuplicates(["comment_id"])


def train_stance(
    usable_df: DataFrame,
    annotations_df: DataFrame,
    folder: str,
    holdout_start: Month = defaults.HOLDOUT_START_MONTH,
) -> TermClassifier:
    """Train on the months before ``holdout_start``, and save the model and its held-out metrics in ``folder``."""
    classifier = TermClassifier(usable_df.sparkSession, folder, STANCES)
    labels_df = stance_labels(annotations_df)
    comments_df = usable_df.select(
        "comment_id", "body", in_or_after_month(holdout_start).alias("held_out")
    )
    examples_df = materialize(
        deduplicate_by_comment(
            with_stance_terms(comments_df.join(labels_df, "comment_id")).drop("body")
        )
    )
    classifier.train(examples_df.filter("not held_out"), penalty=3.0)
    classifier.report(classifier.predict(examples_df.filter("held_out")))
    return classifier


def train_and_predict_stance(
    usable_df: DataFrame,
    annotations_df: DataFrame,
    folder: str,
    holdout_start: Month = defaults.HOLDOUT_START_MONTH,
) -> DataFrame:
    """Run :func:`train_stance` and return every comment's prediction."""
    classifier = train_stance(usable_df, annotations_df, folder, holdout_start)
    labels_df = stance_labels(annotations_df)
    comments_df = usable_df.select(
        "comment_id", "body", in_or_after_month(holdout_start).alias("held_out")
    )
    output_cols = ["held_out", "predicted", "confidence"]
    scored_df = deduplicate_by_comment(
        _score(comments_df, classifier).select("comment_id", *output_cols)
    )
    return scored_df.join(labels_df, "comment_id", "left").select(
        "comment_id", "label", *output_cols
    )


def score_stance(comments_df: DataFrame, folder: str) -> DataFrame:
    """Apply the model saved in ``folder`` to a batch or streaming DataFrame.

    Adds ``predicted``, its ``confidence``, and ``stance_score``: the probability of bullish minus that
    of bearish, which can be aggregated into a panel like any other score.
    """
    return _score(
        comments_df, TermClassifier(comments_df.sparkSession, folder, STANCES)
    )


def _score(comments_df: DataFrame, classifier: TermClassifier) -> DataFrame:
    probabilities = F.col("probabilities")
    return classifier.predict(with_stance_terms(comments_df)).select(
        *comments_df.columns,
        "predicted",
        F.array_max(probabilities).alias("confidence"),
        (probabilities[STANCES.index(1)] - probabilities[STANCES.index(-1)]).alias(
            "stance_score"
        ),
    )


def learn_lexicon(
    usable_df: DataFrame,
    annotations_df: DataFrame,
    lexicon_df: DataFrame,
    min_comments: int = 10,
) -> DataFrame:
    """Weight each word by the smoothed log-likelihood ratio of appearing in bullish versus bearish comments.

    ``is_new`` flags words that are not in ``lexicon_df``.
    """
    non_neutral_df = stance_labels(annotations_df).filter("label <> 0")
    words = F.array_distinct(text.lowercase_tokens(text.words(F.col("body")))).alias(
        "words"
    )
    examples_df = materialize(
        deduplicate_by_comment(
            usable_df.join(non_neutral_df, "comment_id").select(
                "comment_id", "label", words
            )
        )
    )
    stance_conditions = {
        "bullish": F.col("label") == 1,
        "bearish": F.col("label") == -1,
    }

    def log_likelihood(stance: str) -> Column:
        return F.log(
            (F.col(stance) + 1)
            / (examples_df.agg(F.count_if(stance_conditions[stance])).scalar() + 2)
        )

    return (
        examples_df.select("label", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(
            *(
                F.count_if(condition).alias(stance)
                for stance, condition in stance_conditions.items()
            )
        )
        .filter(F.col("bullish") + F.col("bearish") >= min_comments)
        .join(
            lexicon_df.select("word", F.lit(True).alias("known")).distinct(),
            "word",
            "left",
        )
        .select(
            "word",
            *stance_conditions,
            F.round(log_likelihood("bullish") - log_likelihood("bearish"), 10).alias(
                "weight"
            ),
            F.isnull("known").alias("is_new"),
        )
    )
