"""Apply any number of sentiment models in one pass over the comments."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerchorus.functions import text
from tickerchorus.functions.arrays import evaluate_once
from tickerchorus.operators.lookup import WordLookup
from tickerchorus.operators.sentiment.dictionary import DictionaryModel
from tickerchorus.operators.sentiment.model import SentimentModel, TokenizedComment
from tickerchorus.operators.sentiment.polarity import PolarityModel
from tickerchorus.operators.sentiment.valence import ValenceModel
from tickerchorus.operators.symbols import TickerFinder
from tickerchorus.runtime import run_concurrently

MODELS: dict[str, SentimentModel] = {
    model.name: model for model in (DictionaryModel(), ValenceModel(), PolarityModel())
}

# Lexicons keyed by model name, or by a model instance for non-default settings.
Lexicons = Mapping[str | SentimentModel, DataFrame]


class Scorer:
    """Scores ``body`` with several models, which share one tokenization and one lookup per token.

    Scoring is row-wise and supports both batch and streaming DataFrames.
    """

    def __init__(self, lexicons: Lexicons):
        if not lexicons:
            raise ValueError("Scoring needs at least one word list.")
        models = [
            MODELS[model] if isinstance(model, str) else model for model in lexicons
        ]
        entries = [
            model.entries(lexicon) for model, lexicon in zip(models, lexicons.values())
        ]
        self._table, (self._tallies, self._results) = run_concurrently(
            entries[0].sparkSession,
            partial(_merge_lexicons, entries),
            partial(_build_scoring_columns, models),
        )

    def __call__(self, comments: DataFrame) -> DataFrame:
        """Add every model's output columns. A comment with no hits or a null body scores 0."""
        # Also look up the parts of words split on apostrophes, prepended to the whole-word tokens.
        with_parts = comments.withColumn(
            "_parts", text.extract_apostrophe_parts(_body_or_empty())
        )
        whole_words = evaluate_once(
            F.size("_parts"),
            lambda num_parts: F.filter(
                "_matches", lambda match: match["position"] >= num_parts
            ),
        )
        return (
            self._table.with_matches(
                with_parts, F.concat("_parts", text.words(_body_or_empty())), "_matches"
            )
            .withColumn("_words", whole_words)
            .withColumns(self._tallies)
            .withColumns(self._results)
            .drop("_parts", "_matches", "_words", *self._tallies)
        )


def _body_or_empty() -> Column:
    return F.coalesce("body", F.lit(""))


def _merge_lexicons(entries: list[DataFrame]) -> WordLookup:
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), entries
    )
    fields = [F.max(name).alias(name) for name in combined.columns if name != "word"]
    return WordLookup(combined.groupBy("word").agg(*fields), lower_case=True)


def _build_scoring_columns(
    models: list[SentimentModel],
) -> tuple[dict[str, Column], dict[str, Column]]:
    comment = TokenizedComment(_body_or_empty(), F.col("_words"), F.col("_matches"))
    tallies, results = {}, {}
    for model in models:
        tallies[f"_{model.name}"] = model.tally(comment)
        results |= model.results(comment, F.col(f"_{model.name}"))
    return tallies, results


class TickerScorer:
    """Extracts tickers, then scores only the comments that mention at least one."""

    def __init__(self, universe: DataFrame, lexicons: Lexicons):
        self._find, self._score = run_concurrently(
            universe.sparkSession,
            partial(TickerFinder, universe),
            partial(Scorer, lexicons),
        )

    def __call__(self, comments: DataFrame) -> DataFrame:
        """Filter to comments that mention a ticker and add ``tickers`` and every model's output columns."""
        return self._score(self._find(comments))


def score_comments(comments: DataFrame, lexicons: Lexicons) -> DataFrame:
    """Score every comment with each model in ``lexicons``."""
    return Scorer(lexicons)(comments)


def score_columns(models: Iterable[str] = MODELS) -> dict[str, str]:
    """Map model names to their score column names."""
    return {name: MODELS[name].score_column for name in models}


def hits_column(model: str) -> str:
    """Return the name of the column that counts a model's lexicon hits."""
    return f"{model}_hits"


def model_scores(scored: DataFrame, score_cols: Mapping[str, str]) -> DataFrame:
    """Unpivot the score columns into one row per ``model`` with its ``sentiment``."""
    structs = [
        F.struct(F.lit(model).alias("model"), F.col(column).alias("sentiment"))
        for model, column in score_cols.items()
    ]
    return scored.select("*", F.inline(F.array(*structs)))
