"""Tests for parsing, cleaning and sampling comments. All bodies and malformed lines are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, table
from tickerchorus.operators import archive, comments
from tickerchorus.operators.symbols import comments_with_tickers, symbol_universe
from tickerchorus.sources import schemas


def test_usable_body_requires_more_than_ten_code_points(spark):
    bodies_df = table(
        spark,
        "body string",
        [(body,) for body in (None, "x" * 10, "🚀" * 10, "x" * 11, " " * 11)],
    )
    assert_same_rows(
        bodies_df.filter(comments.has_usable_body()), [("x" * 11,), (" " * 11,)]
    )


def test_only_exact_deletion_markers_are_dropped(spark):
    bodies_df = table(
        spark, "body string", [("[deleted]",), ("[removed]",), ("[Deleted]",)]
    )
    assert_same_rows(
        bodies_df.filter(comments.has_usable_body(longer_than=0)), [("[Deleted]",)]
    )


def test_selection_matches_communities_exactly_and_keeps_duplicates(spark):
    keys = [("stocks", 2024, 1)] * 2 + [
        ("Stocks", 2024, 1),
        ("stocks ", 2024, 6),
        ("stocks", 2024, 7),
        (None, 2024, 1),
    ]
    comments_df = table(
        spark, "subreddit string, year int, month int", keys
    ).withColumn("body", F.lit("long enough body"))
    assert_same_rows(
        comments.select_comments(
            comments_df, comments.CommentSelection(fraction=1)
        ).drop("body"),
        keys[:2],
    )
    assert (
        comments.select_comments(
            comments_df, comments.CommentSelection(communities=None, fraction=1)
        ).count()
        == 4
    )


@pytest.mark.parametrize("wrong", [{"fraction": 7}, {"first_month": (2025, 1)}])
def test_rejects_invalid_selection(wrong):
    with pytest.raises(ValueError):
        comments.CommentSelection(**wrong)


def test_keyed_sample_is_independent_of_partitioning_and_grows_with_fraction(spark):
    def sample_ids(partitions, fraction):
        ids_df = spark.range(0, 5000, numPartitions=partitions).toDF("comment_id")
        return set(comments.keyed_sample(ids_df, fraction).collect())

    small_sample = sample_ids(1, 0.07)
    assert 260 < len(small_sample) < 440
    assert small_sample == sample_ids(7, 0.07) < sample_ids(3, 0.2)


def test_random_sample_selects_duplicates_independently(spark):
    duplicates_df = spark.range(5000).select(F.lit(1).alias("comment_id"))
    assert 260 < comments.random_sample(duplicates_df).count() < 440


def test_tickers_are_distinct_sorted_listed_and_not_excluded(spark):
    listings_df = table(
        spark,
        schemas.LISTINGS,
        [(symbol, "east") for symbol in ("bbb ", "AAA", "AI", "NA", "", None)],
    )
    universe = symbol_universe(
        listings_df, table(spark, schemas.EXCLUDED_SYMBOLS, [("AI",)])
    )
    bodies = ["BBB's and $AAA, AAA", "$AI $aaa AAABBB CCC NAN", "NA🚀", "NA🚀", None]
    matched_df = comments_with_tickers(
        table(spark, "body string", [(body,) for body in bodies]), universe
    )
    assert_same_rows(
        matched_df, [(bodies[0], ["AAA", "BBB"]), ("NA🚀", ["NA"]), ("NA🚀", ["NA"])]
    )


def test_every_line_is_classified_as_valid_or_malformed(spark):
    complete_line = json.dumps(
        {"body": 'a "quoted" } brace\\', "nested": {"list": [1, {}]}, "score": 1}
    )
    valid_lines = [
        complete_line,
        f" {complete_line}\r\n",
        "{}",
        '{"score":1,"score":1}',
        '{"_seal":[]}',
    ]
    truncated_lines = [complete_line[:end] for end in range(len(complete_line))]
    invalid_lines = [
        None,
        " ",
        "null",
        "5",
        "[{}]",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        '{},{"_seal":"1"}]',
    ]
    invalid_lines += [
        "{'a':1}",
        '{"a":NaN}',
        '{"a":1,}',
        '{"a":01}',
        '{"a":"raw\ttab"}',
        '{"a":"\\x"}',
    ]
    lines_df = table(
        spark,
        "line string",
        [(line,) for line in valid_lines + truncated_lines + invalid_lines],
    )
    classified_df = archive.classify_lines(lines_df.selectExpr("line", "line as raw"))
    assert_same_rows(
        classified_df.filter("reason is null").select("raw"),
        [(line,) for line in valid_lines],
    )
    assert_same_rows(
        classified_df.filter("reason is not null").select("line"),
        [(line,) for line in truncated_lines + invalid_lines],
    )


def test_type_mismatch_does_not_affect_other_fields(spark):
    lines = [
        '{"year":[2024],"score":"5","archived":"true","month":3,"created_utc":1711244890.50,"author":true}',
        '{"flair":{"body":"inner"},"score":2.5,"year":99999999999,"body":"\\u00e9\\n","created_utc":17,"Month":1}',
    ]
    classified_df = archive.classify_lines(
        table(spark, "line string", [(line,) for line in lines])
    )
    parsed_rows = classified_df.drop("line", "reason").collect()
    assert [
        {name: value for name, value in row.asDict().items() if value is not None}
        for row in parsed_rows
    ] == [
        {"month": 3, "created_utc": "1711244890.50", "author": "true"},
        {"body": "é\n", "created_utc": "17"},
    ]
