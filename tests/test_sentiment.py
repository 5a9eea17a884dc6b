"""Tests for the dictionary, valence and polarity sentiment models on synthetic text."""

import math
import time

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_physical_plan, table
from tickerchorus.operators.sentiment import TickerScorer, score_comments
from tickerchorus.operators.sentiment.dictionary import DictionaryModel
from tickerchorus.operators.sentiment.valence import ValenceModel
from tickerchorus.sources import schemas

# Maps text to (positive hits, negative hits, score).
DICTIONARY_CASES = {
    "good gains, bad losses": (2, 2, 0),
    "good GOOD bad": (2, 1, 1 / 3),
    "a loss improved": (0, 0, 0),
    "not good": (1, 0, 1),
    "gain's 'bad' good2bad": (2, 2, 0),
}
# Maps text to the valence sum before normalization.
VALENCE_CASES = {
    "good": 2,
    "very good": 2.293,
    "very very bad": -2.586,
    "not good": -1.48,
    "not not good": -1.48,
    "not one two good": -1.48,
    "not one two three good": 2,
    "isn't very good": -0.74 * 2.293,
    "good but bad": 1 - 3,
    "good but good but good": 1 + 3 + 3,
    "it is GOOD": 2.733,
    "IT IS GOOD": 2,
    "bad!!!!!!": -2 - 4 * 0.292,
    "good bad!": 0,
    "'good' good's": 0,
    "nothing here": 0,
}
POLARITY_CASES = {
    "good": 0.6,
    "very good": 0.9,
    "NOT GOOD": -0.3,
    "not very good": -0.45,
    "not so good": 0.6,
    "very so good": 0.6,
    "good but bad": 0.1,
    "good plain": 0.3,
    "hugely good": 1,
    "nothing here": 0,
}


@pytest.fixture(scope="module")
def lexicons(spark):
    dictionary = [
        ("gain", 2009, 0),
        ("GOOD", 1, None),
        ("IMPROVED", 1, 0),
        ("LOSS", 0, 1),
        ("BAD", -2020, 1),
        (None, 1, 1),
    ]
    valence = [
        {"word": "good", "valence": 2.0},
        {"word": "bad", "valence": -2.0},
        {"word": "very", "boost": 0.293},
        {"word": "not", "negator": True},
        {"word": "isn't", "negator": True},
        {"word": "but", "contrast": True},
    ]
    polarity = [
        *({"word": "good", "polarity": score} for score in (0.5, 0.7, math.nan)),
        {"word": "bad", "polarity": -0.4},
        {"word": "plain", "polarity": 0.0},
        {"word": "very", "intensity": 1.5},
        {"word": "hugely", "intensity": 3.0},
        {"word": "not", "negator": True},
    ]
    entries_by_model = {
        "dictionary": dictionary,
        "valence": valence,
        "polarity": polarity,
    }
    return {
        model: table(spark, schemas.LEXICONS[model], entries)
        for model, entries in entries_by_model.items()
    }


@pytest.fixture(scope="module")
def bodies(spark):
    texts = [*DICTIONARY_CASES, *VALENCE_CASES, *POLARITY_CASES, "", None]
    return table(spark, "body string", [(body,) for body in texts])


@pytest.fixture(scope="module")
def scored(bodies, lexicons):
    return {row.body: row for row in score_comments(bodies, lexicons).collect()}


@pytest.mark.parametrize("body, expected", DICTIONARY_CASES.items())
def test_dictionary(scored, body, expected):
    row = scored[body]
    assert (row.positive, row.negative, row.normalized_sentiment_score) == expected


@pytest.mark.parametrize("body, total", VALENCE_CASES.items())
def test_valence(scored, body, total):
    assert scored[body].compound == round(total / math.sqrt(total**2 + 15), 4)


@pytest.mark.parametrize("body, expected", POLARITY_CASES.items())
def test_polarity(scored, body, expected):
    assert scored[body].polarity_score == expected


@pytest.mark.parametrize("body", ["", None])
def test_empty_or_null_text_scores_zero(scored, body):
    assert set(scored[body][1:]) == {0}


@pytest.mark.parametrize("model", schemas.LEXICONS)
def test_model_scores_are_independent_of_other_models(bodies, lexicons, scored, model):
    for row in score_comments(bodies, {model: lexicons[model]}).collect():
        assert row.asDict().items() <= scored[row.body].asDict().items()


def test_scoring_rules_are_configurable(spark, lexicons):
    models = {
        DictionaryModel(stem=False): lexicons["dictionary"],
        ValenceModel(negation_factor=-1.0, shares=True): lexicons["valence"],
    }
    row = score_comments(
        table(spark, "body string", [("good loss improved, gains not good",)]), models
    ).first()
    assert (row.positive, row.negative, row.compound) == (3, 1, 0)
    assert (row.pos, row.neu, row.neg) == (0.3, 0.4, 0.3)


def test_empty_lexicons_score_zero(bodies, lexicons):
    rows = score_comments(
        bodies, {model: lexicon.limit(0) for model, lexicon in lexicons.items()}
    ).collect()
    assert {value for row in rows for value in row[1:]} == {0}


def test_long_text_is_scored_in_linear_time_without_truncation(spark, lexicons):
    long_text_df = spark.range(100_000, 100_001).select(
        F.concat(F.repeat(F.lit("ISN'T GOOD "), "id"), F.lit("but bad"))
    )
    start_time = time.monotonic()
    row = score_comments(long_text_df.toDF("body"), lexicons).drop("body").first()
    assert (row.positive, row.negative, row.valence_hits, row.polarity_hits) == (
        100_000,
        1,
        100_001,
        100_001,
    )
    assert time.monotonic() - start_time < 60


def test_lookups_over_broadcast_limit_use_joins_with_same_result(
    spark, bodies, lexicons, scored, tiny_broadcast_limit
):
    joined_df = score_comments(bodies, lexicons)
    assert "Join" in get_physical_plan(joined_df)
    assert_same_rows(joined_df, [scored[row.body] for row in bodies.collect()])
    universe_df = table(spark, "ticker string", [("IT",), ("GOOD",)])
    mentions_df = TickerScorer(universe_df, {"polarity": lexicons["polarity"]})(
        bodies.filter("body like 'IT%'")
    )
    assert_same_rows(mentions_df, [("IT IS GOOD", ["GOOD", "IT"], 1, 0.6)])
