"""Disambiguate excluded symbols, such as AI or IT, which can be either a ticker or an ordinary word."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerchorus import defaults
from tickerchorus.functions import text
from tickerchorus.functions.arrays import evaluate_once
from tickerchorus.functions.dates import Month, in_or_after_month
from tickerchorus.learning.classifier import TermClassifier
from tickerchorus.learning.evaluation import rate
from tickerchorus.learning.labels import sense_labels
from tickerchorus.operators.symbols import TickerFinder
from tickerchorus.runtime import materialize

MENTION_KEY = ["comment_id", "symbol"]
_TOKEN_PATTERN = r"[\p{L}\p{N}_]+|[^ \t]"


def extract_context_terms(body: Column, symbol: Column) -> Column:
    """Build context features from the two tokens on either side of every occurrence of ``symbol``."""

    def build_terms_at(tokens: Column, index: Column) -> Column:
        far_left, left, right, far_right = (
            _normalize_token(F.get(tokens, index + offset)) for offset in (-2, -1, 1, 2)
        )
        context_features = {
            "left": [left],
            "right": [right],
            "far left": [far_left],
            "far right": [far_right],
            "after": [left, symbol],
            "before": [symbol, right],
            "between": [left, symbol, right],
        }
        terms = F.array(
            *(
                F.concat_ws(" ", F.lit(f"{name}:"), *parts)
                for name, parts in context_features.items()
            )
        )
        return F.when(tokens[index] == symbol, terms)

    return evaluate_once(
        text.find_all(body, _TOKEN_PATTERN),
        lambda tokens: F.flatten(
            F.array_compact(
                F.transform(tokens, lambda _, index: build_terms_at(tokens, index))
            )
        ),
    )


def _normalize_token(token: Column) -> Column:
    """Lowercase a token, mapping numbers to "0" and sentence or text boundaries to a period."""
    is_boundary = token.isNull() | token.isin(".", "!", "?", "\n", "\r")
    return (
        F.when(is_boundary, ".")
        .when(token.rlike(r"\A\d"), "0")
        .otherwise(F.lower(token))
    )


def learn_symbol_sense(
    usable_df: DataFrame,
    ambiguous_symbols_df: DataFrame,
    annotations_df: DataFrame,
    folder: str,
    holdout_start: Month = defaults.HOLDOUT_START_MONTH,
) -> DataFrame:
    """Train on the months before ``holdout_start``, evaluate on the rest, and classify each ambiguous ticker mention."""
    classifier = TermClassifier(usable_df.sparkSession, folder, (False, True))
    ticker_finder = TickerFinder(ambiguous_symbols_df)
    labels_df = sense_labels(annotations_df)

    def extract_mentions(comments_df: DataFrame) -> DataFrame:
        mentions_df = ticker_finder(comments_df).withColumn(
            "symbol", F.explode("tickers")
        )
        terms = extract_context_terms(F.col("body"), F.col("symbol"))
        return mentions_df.select(
            *MENTION_KEY,
            in_or_after_month(holdout_start).alias("held_out"),
            terms.alias("terms"),
        )

    def classify_mentions(df: DataFrame) -> DataFrame:
        probability = F.col("probabilities")[1]
        return classifier.predict(df).withColumns(
            {"probability": probability, "predicted": probability >= 0.5}
        )

    annotated_df = usable_df.join(
        annotations_df.select("comment_id").distinct(), "comment_id", "left_semi"
    )
    examples_df = materialize(
        extract_mentions(annotated_df)
        .dropDuplicates(MENTION_KEY)
        .join(labels_df, MENTION_KEY)
    )
    classifier.train(examples_df.filter("not held_out"), penalty=1.0)
    label = F.col("label")
    predicted = F.col("predicted")
    classifier.report(
        classify_mentions(examples_df.filter("held_out")),
        rate(label, among=predicted).alias("precision"),
        rate(predicted, among=label).alias("recall"),
    )
    predictions_df = classify_mentions(extract_mentions(usable_df)).select(
        *MENTION_KEY, "held_out", "probability", predicted.alias("is_stock")
    )
    return (
        predictions_df.dropDuplicates(MENTION_KEY)
        .join(labels_df, MENTION_KEY, "left")
        .select(*MENTION_KEY, "label", "held_out", "probability", "is_stock")
    )
