"""Tests for the text, numeric and date column expressions."""

import hashlib
import math
import re
from datetime import date

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import table
from tickerchorus.functions import dates, numeric, text


def evaluate_expression(spark, data_type, values, expression):
    df = table(spark, f"x {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(expression(F.col("x"))).collect()]


@given(
    st.lists(
        st.text("ABCab$ _'1é²\u0301\n🚀\U0001d400\U0001d7d8", max_size=14),
        min_size=150,
        max_size=200,
    )
)
@example(
    [
        "$AAA and AAA, BBB's",
        "AAABBB AAA_x AAA2 2AAA",
        "éAAA AAAé AAA²",
        "🚀AAA🚀",
        "\U0001d400AAA",
        "AAA\u0301",
    ]
)
def test_symbol_boundaries_match_python_regex(spark, bodies):
    actual = evaluate_expression(
        spark,
        "string",
        bodies,
        lambda body: F.struct(
            text.extract_symbol_candidates(body), text.extract_cashtags(body)
        ),
    )
    assert [tuple(pair) for pair in actual] == [
        (
            re.findall(r"(?<!\w)[A-Z]{1,5}(?!\w)", body),
            re.findall(r"(?<=\$)[A-Z]{1,5}(?!\w)", body),
        )
        for body in bodies
    ]


def test_strips_longest_suffix_once_unless_it_is_the_whole_token(spark):
    stems = {
        "LOSSES": "LOSS",
        "LOSS": "LOS",
        "GAINED": "GAIN",
        "SINGS": "SING",
        "ING": "ING",
        "ES": "ES",
        "AS": "A",
    }
    assert evaluate_expression(spark, "string", stems, text.strip_suffix) == list(
        stems.values()
    )


def test_words_keep_apostrophes_and_parts_split_on_apostrophes(spark):
    actual = evaluate_expression(
        spark,
        "string",
        ["isn't 'it' rock'n'roll2go"],
        lambda x: F.array(text.words(x), text.extract_apostrophe_parts(x)),
    )
    assert actual == [
        [
            ["isn't", "'it'", "rock'n'roll", "go"],
            ["isn", "t", "it", "rock", "n", "roll"],
        ]
    ]


def test_normalize_symbol_trims_unicode_whitespace(spark):
    assert evaluate_expression(
        spark, "string", ["\u00a0 brk b\t\n", "\u2003", None], text.normalize_symbol
    ) == ["BRK B", "", None]


def test_rounding_matches_numpy_for_every_five_digit_weight(spark):
    percent = numeric.round_half_even(F.col("id") / 100_000 * 100, 2)
    rounded = spark.range(100_001).select(percent).toArrow().column(0).to_numpy()
    assert np.array_equal(rounded, np.round(np.arange(100_001) / 100_000 * 100, 2))


def test_fixed_point_sum_avoids_floating_point_error(spark):
    values_df = table(
        spark,
        "x double",
        [(value,) for value in (1e15, 0.1, 0.2, -1e15, -0.3, 0.0, None)],
    )
    for df in (values_df.coalesce(1), values_df.repartition(3), values_df.limit(0)):
        assert df.agg(numeric.fixed_point_sum(F.col("x"))).first()[0] == 0


def test_non_finite_values_become_null(spark):
    assert (
        evaluate_expression(
            spark, "double", [-1.5, math.nan, math.inf, -math.inf, None], numeric.finite
        )
        == [-1.5] + [None] * 4
    )


def test_correlation_with_a_constant_is_null(spark):
    df = table(spark, "x double, y double", [(1.0, 0.1), (2.0, 0.1), (4.0, 0.1)])
    assert df.agg(numeric.safe_corr(F.col("x"), F.col("y"))).first()[0] is None


@pytest.mark.parametrize("key", [1234, -5, 2**63 - 1])
def test_key_is_sampled_when_fraction_exceeds_normalized_md5_prefix(spark, key):
    normalized_hash = int(hashlib.md5(f"30:{key}".encode()).hexdigest()[:8], 16) / 2**32
    fractions = [0, normalized_hash, math.nextafter(normalized_hash, 1), 1]
    actual = evaluate_expression(
        spark,
        "long",
        [key],
        lambda x: F.array(*(numeric.is_sampled(x, F.lit(30), f) for f in fractions)),
    )
    assert actual == [[False, False, True, True]]


def test_epoch_parsing_requires_plain_digits_and_dates_use_utc(spark):
    texts = ["86399", "86400", "", " 1", "1.0", "-1", "1\n", "12345678901", None]
    actual = evaluate_expression(
        spark, "string", texts, lambda x: dates.utc_date(dates.parse_epoch_seconds(x))
    )
    assert actual == [date(1970, 1, 1), date(1970, 1, 2)] + [None] * 7


def test_period_can_span_year_boundary(spark):
    months_df = table(
        spark,
        "year int, month int",
        [(year, month) for year in (2023, 2024, 2025) for month in range(14)],
    )
    matched_rows = months_df.filter(dates.in_period((2023, 11), (2024, 2))).collect()
    assert [tuple(row) for row in matched_rows] == [
        (2023, 11),
        (2023, 12),
        (2024, 1),
        (2024, 2),
    ]
