"""Test that sketch and sampling estimates stay within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from tests.support import assert_same_rows, run_reference_sql
from tickerchorus.plans import crowd
from tickerchorus.reports import estimates


def group_sql_results(folder, query_name, columns):
    groups = defaultdict(list)
    for *key, value in run_reference_sql(query_name, folder).select(columns).fetchall():
        groups[tuple(key)].append(value)
    return groups


def test_reach_approximates_distinct_author_count(spark, tables):
    expected_authors = defaultdict(list)
    for (ticker, year, month), authors in group_sql_results(
        tables, "ticker_mentions", "ticker, year, month, author"
    ).items():
        if known_authors := [
            author for author in authors if author not in (None, "[deleted]")
        ]:
            expected_authors[ticker, f"{year:04d}-{month:02d}"] += known_authors
            expected_authors[ticker, "all"] += known_authors
    rows = crowd.approx_ticker_reach(spark, tables).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [(*key, len(authors)) for key, authors in expected_authors.items()],
    )
    for ticker, period, _, estimate in rows:
        distinct_count = len(set(expected_authors[ticker, period]))
        assert (
            estimate >= 1
            and abs(estimate - distinct_count) <= 0.05 * distinct_count + 2
        )


def test_monthly_sketches_estimate_reach_over_month_range(spark):
    mentions_df = spark.range(300_000).selectExpr(
        "2024 as year",
        "int(id / 100000) + 1 as month",
        "string(id % 150000) as author",
        "array('A') as tickers",
    )
    reach = estimates.estimate_reach_between(
        estimates.build_author_sketches(mentions_df), (2024, 2), (2024, 3)
    ).first()
    assert reach.mentions == 200_000
    assert reach.authors == pytest.approx(150_000, rel=0.05)


def test_quantiles_are_observed_scores_within_rank_tolerance(spark, tables):
    scores = group_sql_results(tables, "scored_mentions", "model, ticker, sentiment")
    rows = crowd.approx_score_quantiles(spark, tables).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [(*key, len(values)) for key, values in scores.items()],
    )
    for model, ticker, count, *quantiles in rows:
        values, tolerance = (
            sorted(round(score, 8) for score in scores[model, ticker]),
            0.01 * count + 1,
        )
        assert quantiles == sorted(quantiles)
        for probability, quantile in zip((0.1, 0.5, 0.9), quantiles):
            min_rank = bisect_left(values, round(quantile, 8)) + 1
            max_rank = bisect_right(values, round(quantile, 8))
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_sampled_estimates_are_deterministic_and_within_tolerance(spark, tables):
    scores = group_sql_results(tables, "scored_mentions", "model, ticker, sentiment")
    rows = crowd.sampled_signal_estimates(spark, tables).collect()
    assert_same_rows(crowd.sampled_signal_estimates(spark, tables), rows)
    assert {ticker for (_, ticker), values in scores.items() if len(values) >= 300} <= {
        row.ticker for row in rows
    }
    for row in rows:
        population = scores["dictionary", row.ticker]
        tolerance = 19 * math.sqrt(len(population)) + 60
        assert row.sampled <= len(population)
        assert row.standard_error == pytest.approx(math.sqrt(0.93 * row.sampled) / 0.07)
        assert (
            abs(row.estimated_mentions - len(population)) <= tolerance
            and abs(row.estimated_sentiment - sum(population)) <= tolerance
        )
