"""Tests for signal panels, top-k selection and portfolio weights."""

import math
from collections import defaultdict

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from tests.support import assert_same_rows, run_reference_sql, table
from tickerchorus.operators import signals, weights
from tickerchorus.plans.portfolios import capped_weights

SCORED_SCHEMA = (
    "subreddit string, year int, month int, tickers array<string>, mood double"
)
MONTHLY_KEY_SCHEMA = (
    "model string, subreddit string, year int, month int, ticker string"
)


def compute_monthly_sums(spark, rows):
    return signals.aggregate_monthly_sums(
        table(spark, SCORED_SCHEMA, rows), {"m": "mood"}
    )


def compute_monthly_weights(spark, monthly_scores, **options):
    """Compute weights for each list of scores as a separate monthly portfolio."""
    rows = [
        ("m", str(index), 2024, 1, f"T{rank}", rank, float(score))
        for index, scores in enumerate(monthly_scores)
        for rank, score in enumerate(scores, start=1)
    ]
    picks_df = table(
        spark, f"{MONTHLY_KEY_SCHEMA}, rank int, {signals.SIGNAL_SCORE} double", rows
    )
    result = [[] for _ in monthly_scores]
    for row in sorted(
        weights.compute_portfolio_weights(picks_df, **options).collect(),
        key=lambda row: row.rank,
    ):
        result[int(row.subreddit)].append((row.weight, row.weight_pct))
    return result


def test_eligibility_requires_ten_mentions_and_positive_total(spark):
    scores_by_ticker = {
        "OK": [0.1] + [0.0] * 9,
        "FEW": [1.0] * 9,
        "EVEN": [0.1, 0.2, -0.3] * 4,
        "NAN": [math.nan] * 10,
    }
    rows = [
        ("s", 2024, 1, [ticker], score)
        for ticker, scores in scores_by_ticker.items()
        for score in scores
    ]
    assert [
        row.ticker
        for row in signals.filter_eligible_signals(
            compute_monthly_sums(spark, rows)
        ).collect()
    ] == ["OK"]


def test_overall_totals_include_ineligible_communities_and_means_skip_nulls(spark):
    rows = [("big", 2024, 1, ["A"], 0.5)] * 9 + [
        ("big", 2024, 1, ["A"], None),
        ("big", 2024, 2, ["A"], None),
    ]
    panel_df = signals.build_signal_panel(
        compute_monthly_sums(spark, [*rows, ("small", 2024, 1, ["A"], -1.0)])
    )
    assert_same_rows(
        panel_df,
        [
            ("m", "big", 2024, 1, "A", 10, 0.5, 11, 4.5, 12, 3.5),
            ("m", "big", 2024, 2, "A", 1, None, 11, 4.5, 12, 3.5),
        ],
    )


def test_point_in_time_eligibility_does_not_look_ahead(spark):
    sums_df = compute_monthly_sums(
        spark, [("s", 2023, 12, ["A"], 1.0)] + [("s", 2024, 1, ["A"], 1.0)] * 9
    )
    assert signals.filter_eligible_signals(sums_df).count() == 2
    assert [
        row.year
        for row in signals.filter_eligible_signals(
            sums_df, point_in_time=True
        ).collect()
    ] == [2024]


def test_ties_break_alphabetically_by_ticker_despite_floating_point_error(spark):
    rows = [
        ("m", "s", 2024, 1, *pick)
        for pick in (("C", 3, 0.1), ("B", 1, 0.3), ("A", 2, -1.0), ("D", 5, -1.0))
    ]
    picks_df = signals.select_top_signals(
        table(spark, f"{MONTHLY_KEY_SCHEMA}, mentions long, sentiment double", rows),
        top_k=3,
    )
    assert_same_rows(picks_df.select("ticker", "rank"), [("B", 1), ("C", 2), ("A", 3)])


def test_weights_match_worked_examples(spark):
    assert compute_monthly_weights(
        spark, [[5, 2, 0], [1, 1, 1], [4, -2], [-1, -1]]
    ) == [
        [(0.6, 60), (0.3, 30), (0.1, 10)],
        [(0.33333, 33.33), (0.33333, 33.33), (0.33333, 33.34)],
        [(1.25, 125), (-0.25, -25)],
        [(None, None), (None, None)],
    ]


def test_max_holdings_is_applied_before_weighting(spark):
    assert compute_monthly_weights(spark, [[3, 1, 1]], smoothing=0, max_holdings=2) == [
        [(0.75, 75), (0.25, 25)]
    ]


@given(
    st.lists(
        st.lists(st.floats(-0.9, 500), min_size=1, max_size=15),
        min_size=20,
        max_size=30,
    )
)
def test_percentages_sum_to_one_hundred(spark, monthly_scores):
    for portfolio in compute_monthly_weights(spark, monthly_scores):
        assert sum(percent for _, percent in portfolio) == pytest.approx(100, abs=1e-9)


def cap_and_redistribute(raw_weights, cap=0.2):
    if len(raw_weights) * cap <= 1:
        return [1 / len(raw_weights)] * len(raw_weights)
    capped_indices = set()
    while True:
        scale = (1 - cap * len(capped_indices)) / sum(
            weight
            for index, weight in enumerate(raw_weights)
            if index not in capped_indices
        )
        over_cap_indices = {
            index
            for index, weight in enumerate(raw_weights)
            if weight * scale > cap + 1e-12
        } - capped_indices
        if not over_cap_indices:
            return [
                cap if index in capped_indices else weight * scale
                for index, weight in enumerate(raw_weights)
            ]
        capped_indices |= over_cap_indices


def expected_capped_weights(holdings):
    portfolios = defaultdict(dict)
    for *portfolio_key, ticker, weight in holdings:
        if round(weight, 8) > 0:
            portfolios[tuple(portfolio_key)][ticker] = weight
    return [
        (
            *portfolio_key,
            ticker,
            portfolio[ticker] / sum(portfolio.values()),
            capped_weight,
        )
        for portfolio_key, portfolio in portfolios.items()
        for ticker, capped_weight in zip(
            portfolio, cap_and_redistribute(list(portfolio.values()))
        )
    ]


@given(
    st.lists(
        st.lists(st.floats(-1, 1000), min_size=1, max_size=12), min_size=20, max_size=30
    )
)
@example(
    [
        [1e12, 1e9, 1e6, 1e3, 1.0, 1e-3],
        [1.0] * 5,
        [1.0] * 6,
        [64.0, 32.0, 16.0, 8.0, 4.0, 2.0, 1.0, 1e-9],
    ]
)
def test_cap_weights_matches_iterative_redistribution(spark, portfolios):
    rows = [
        ("m", str(i), 2024, 1, f"T{j}", weight)
        for i, portfolio in enumerate(portfolios)
        for j, weight in enumerate(portfolio)
    ]
    capped_df = weights.cap_weights(
        table(spark, f"{MONTHLY_KEY_SCHEMA}, weight double", rows)
    )
    assert_same_rows(capped_df.drop("weight"), expected_capped_weights(rows))


def test_capped_weights_match_reference_on_shared_tables(spark, tables):
    holdings = [
        row[:6] for row in run_reference_sql("normalized_holdings", tables).fetchall()
    ]
    assert_same_rows(capped_weights(spark, tables), expected_capped_weights(holdings))
