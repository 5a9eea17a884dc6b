"""Check reports against hand-calculated results on small tables, independently of the reference SQL.

All comments and prices are synthetic.
"""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime, timedelta

import pytest

from tests.support import assert_same_rows, write_parquet
from tickerchorus.plans.catalog import QUERIES
from tickerchorus.sources.dataset import TABLES

DEC_1 = date(2023, 12, 1)
DEC_29 = date(2023, 12, 29)
JAN_2 = date(2024, 1, 2)
JAN_15 = date(2024, 1, 15)
JAN_31 = date(2024, 1, 31)
FEB_1 = date(2024, 2, 1)
FEB_29 = date(2024, 2, 29)
FEES_BPS = (0, 5, 10, 25, 50, 100)
UNPRICED_BENCHMARKS = ("QQQ", "SMH", "XLK")


def make_price_rows(**closes_by_ticker):
    return [
        (day, ticker, close)
        for ticker, history in closes_by_ticker.items()
        for day, close in history.items()
    ]


def comments(*specs):
    """Build rows from ``(copies, subreddit, day, author, body)`` tuples, each retrieved at 00:01 UTC."""
    rows = []
    for copies, subreddit, day, author, body in specs:
        created_at = datetime(day.year, day.month, day.day, tzinfo=UTC)
        row = {
            "subreddit": subreddit,
            "year": day.year,
            "month": day.month,
            "author": author,
            "body": body,
        }
        row |= {
            "created_utc": f"{created_at.timestamp():.0f}",
            "retrieved_at": created_at + timedelta(minutes=1),
        }
        rows += [row] * copies
    return [{**row, "comment_id": comment_id} for comment_id, row in enumerate(rows)]


# LONG has no December weights, so November's carry forward to January, giving values of 10,000, 8,000 and 12,000.
# In February, the 3,000 position in A doubles and the 9,000 position in C has no final close. HEDGED's weights sum to zero.
LONG = ("m", "stocks")
HEDGED = ("m", "wallstreetbets")
MARKET_TABLES = {
    "allocations": [
        (*LONG, 2023, 11, "A", 0.5),
        (*LONG, 2023, 11, "b", 0.5),
        (*LONG, 2024, 1, "A", 25),
        (*LONG, 2024, 1, "C", 75),
        (*HEDGED, 2023, 12, "A", 1),
        (*HEDGED, 2023, 12, "B", -1),
    ],
    "prices": make_price_rows(
        A={
            DEC_1: 10,
            DEC_29: 5,
            JAN_2: 10,
            JAN_15: 6,
            JAN_31: 14,
            FEB_1: 10,
            FEB_29: 20,
        },
        B={DEC_1: 10, DEC_29: 10, JAN_2: 20, JAN_15: 20, JAN_31: 20},
        C={FEB_1: 4, FEB_29: math.nan},
        SPY={
            DEC_29: 1,
            JAN_2: 100,
            JAN_15: 90,
            JAN_31: 112.5,
            FEB_1: 100,
            FEB_29: 112.5,
        },
    ),
    "price_downloads": [
        (1, datetime(2025, 1, 1, tzinfo=UTC), FEB_29, [{"ticker": "c", "close": 2.0}])
    ],
}
LONG_CURVE = {
    JAN_2: 10000.0,
    JAN_15: 8000.0,
    JAN_31: 12000.0,
    FEB_1: 12000.0,
    FEB_29: 6000.0,
}


def expected_after_fees(bps):
    """Return LONG's expected trading cost metrics for a fee in basis points.

    As fractions of January's investment, the February rebalance sells 0.4 in A and 0.5 in B, and buys 0.9 in C.
    """
    fee_rate = bps / 10000
    invested = 10000 * (1 - fee_rate)
    traded_value = 10000 + 1.8 * invested
    final_value = invested * (1.2 - 1.8 * fee_rate) / 2
    return (
        bps,
        traded_value,
        traded_value * fee_rate,
        final_value,
        final_value / 10000 - 1,
    )


MARKET_RESULTS = {
    "price_window": [
        (*LONG, "A", date(2023, 11, 1), FEB_29, 7, 0, DEC_1, FEB_29),
        (*LONG, "B", date(2023, 11, 1), FEB_29, 5, 2, DEC_1, JAN_31),
        (*LONG, "C", date(2023, 11, 1), FEB_29, 1, 6, FEB_1, FEB_1),
        *((*HEDGED, ticker, DEC_1, JAN_31, 5, 0, DEC_1, JAN_31) for ticker in "AB"),
    ],
    "extract_held_prices": [
        (
            day,
            ticker,
            float(close),
            0 if ticker == "SPY" else 1 + (day < FEB_1),
            ticker == "SPY",
        )
        for day, ticker, close in MARKET_TABLES["prices"]
        if close > 1
    ],
    "aligned_curves": [
        ("m", day, value, 0.0 if day < FEB_1 else None)
        for day, value in LONG_CURVE.items()
    ],
    "refresh_portfolio_curves": [
        *(
            (*LONG, day, value + 4500 * (day == FEB_29), value)
            for day, value in LONG_CURVE.items()
        ),
        *((*HEDGED, day, 0.0, 0.0) for day in (JAN_2, JAN_15, JAN_31)),
    ],
    "return_summary": [
        (*LONG, "SPY", JAN_2, FEB_29, -0.4, 0.125, -0.525),
        (*HEDGED, "SPY", JAN_2, JAN_31, None, 0.125, None),
        *(
            (*LONG, name, JAN_2, FEB_29, -0.4, None, None)
            for name in UNPRICED_BENCHMARKS
        ),
        *(
            (*HEDGED, name, JAN_2, JAN_31, None, None, None)
            for name in UNPRICED_BENCHMARKS
        ),
    ],
    # With C's close forward-filled, the daily returns are -0.2, 0.5, 0 and 0.25: twice the market's.
    "portfolio_risk": [
        (*LONG, 4, math.sqrt(0.276875 / 3 * 252), -0.2, 0.2),
        (*HEDGED, 2, 0.0, 0.0, 0.0),
    ],
    "benchmark_exposure": [
        (*LONG, "SPY", 3, 2.0, 0.0),
        (*HEDGED, "SPY", 2, 0.0, 0.0),
        *(
            (*portfolio, name, 0, None, None)
            for portfolio in (LONG, HEDGED)
            for name in UNPRICED_BENCHMARKS
        ),
    ],
    "portfolio_turnover": [(*LONG, 2024, 1, 1, 1, 1, 0.75)],
    "return_attribution": [
        (*LONG, "A", 2, 5000.0, 0.0),
        (*LONG, "B", 1, 0.0, 0.0),
        (*LONG, "C", 1, 0.0, 9000.0),
    ],
    "lag_sweep": [
        (*LONG, 0, 1, 3500.0, 0.4),
        (*LONG, 1, 2, 3750.0, -0.625),
        (*LONG, 2, 1, 12000.0, 0.2),
        (*LONG, 3, 1, 10000.0, 1.0),
        *((*HEDGED, lag, 1, 0.0, None) for lag in (0, 1, 2)),
        (*HEDGED, 3, 0, None, None),
    ],
    "trading_cost_sweep": [
        *((*LONG, *expected_after_fees(bps)) for bps in FEES_BPS),
        *((*HEDGED, bps, 0.0, 0.0, 0.0, -1.0) for bps in FEES_BPS),
    ],
}

# Seven trading months spanning a year boundary. The price doubles in the first and halves in the last.
MONTHS = [
    (2023, 8),
    (2023, 9),
    (2023, 10),
    (2023, 11),
    (2023, 12),
    (2024, 1),
    (2024, 2),
    (2024, 3),
]
FLAT_PRICES = {date(*month, day): 10 for month in MONTHS for day in (1, 20)}
HALF_YEAR_TABLES = {
    "allocations": [(*LONG, *month, "A", 1) for month in MONTHS[:-1]],
    "prices": make_price_rows(
        A=FLAT_PRICES | {date(2023, 9, 20): 20, date(2024, 3, 20): 5},
        SPY={date(2023, 9, 1): 100, date(2024, 2, 20): 110, date(2024, 3, 20): 120},
    ),
}
HALF_YEAR_RESULTS = {
    "rolling_window_returns": [
        (*LONG, date(2023, 9, 1), date(2023, 9, 1), date(2024, 2, 20), 1.0, 0.1),
        (*LONG, date(2023, 10, 1), date(2023, 10, 1), date(2024, 3, 20), -0.5, None),
    ]
}

# "good" and "bad" give a valence of 0.25 and -0.25. No comment matches the polarity lexicon.
LOOKUP_TABLES = {
    "listings": [(symbol, "east") for symbol in ("AAA", "BBB", "CCC", "IT")],
    "excluded_symbols": [("IT",)],
    "tone_dictionary": [("gain", 2009, 0), ("LOSS", 0, 2009)],
    "valence_lexicon": [
        {"word": "good", "valence": 1.0},
        {"word": "bad", "valence": -1.0},
    ],
    "polarity_lexicon": [{"word": "nice", "polarity": 0.5}],
}
DEC_20 = date(2023, 12, 20)
JAN_17 = date(2024, 1, 17)
JAN_18 = date(2024, 1, 18)
COMMENT_WITHOUT_TIMESTAMP = {
    "subreddit": "t",
    "year": 2024,
    "month": 1,
    "body": "nothing named",
}
FORUM_TABLES = {
    **LOOKUP_TABLES,
    "comments": [
        *comments(
            (9, "s", DEC_20, "bob", "$BBB has good gains"),
            (3, "s", DEC_20, "cy", "$BBB has good gains"),
            (1, "s", JAN_17, "bob", "AAA has bad losses"),
            (8, "s", DEC_20, "ann", "AAA is good zorp"),
            (3, "s", JAN_17, "ann", "AAA is good zorp"),
            (1, "t", JAN_18, "[deleted]", "AAA bad loss gains aaa"),
            *(
                (1, "t", JAN_18, "dee", body)
                for body in (None, "[deleted]", "AAA is bad")
            ),
            (1, None, JAN_18, "dee", None),
        ),
        *[
            {
                **COMMENT_WITHOUT_TIMESTAMP,
                "comment_id": 100,
                "retrieved_at": datetime(2024, 2, 1, tzinfo=UTC),
            }
        ]
        * 2,
        {
            **COMMENT_WITHOUT_TIMESTAMP,
            "comment_id": 101,
            "created_utc": "1704067199",
            "retrieved_at": datetime(2024, 1, 2, tzinfo=UTC),
        },
    ],
    "annotations": [
        *((comment_id, "r", "BBB", True, 1) for comment_id in range(12)),
        (12, "r", "IT", True, -1),
    ],
    "prices": make_price_rows(
        AAA={JAN_2: 10, JAN_31: 20, FEB_1: 10, FEB_29: 5}, BBB={JAN_2: 10, JAN_31: 10}
    ),
}
DECEMBER = ("s", 2023, 12)
JANUARY = ("s", 2024, 1)


def expected_valence_return(aaa_weight):
    """Compute the valence portfolio's expected total return from AAA's December weight.

    AAA doubles in January while BBB stays flat. In February, the portfolio holds only AAA, which halves.
    """
    return (1 + aaa_weight) / 2 - 1


# December's valence scores are 2 for AAA and 3 for BBB, so AAA's weight is (2 + alpha) / (5 + 2 * alpha).
WEIGHT_BY_SMOOTHING = {
    0.0: 0.4,
    0.5: 0.41667,
    1.0: 0.42857,
    2.0: 0.44444,
    5.0: 0.46667,
    10.0: 0.48,
    100.0: 0.49756,
}
DEFAULT_VALENCE_RETURN = expected_valence_return(WEIGHT_BY_SMOOTHING[1.0])
FORUM_RESULTS = {
    "trending_tickers": [
        (2023, 12, "BBB", 1, 12, 0, 12, 1, 0.25),
        (2023, 12, "AAA", 2, 8, 0, 8, 1, 0.25),
    ],
    "mention_spikes": [
        ("BBB", DEC_20, 12, 0.0, True),
        ("AAA", DEC_20, 8, 0.0, False),
        ("AAA", JAN_17, 4, 8 / 28, False),
        ("AAA", JAN_18, 1, 4 / 28, False),
    ],
    "community_divergence": [
        ("dictionary", "s", "AAA", 12, -1 / 12, 1, 1.0, 25 / 26),
        ("valence", "s", "AAA", 12, 2.5 / 12, 1, -0.25, 25 / 26),
        ("polarity", "s", "AAA", 12, 0.0, 1, 0.0, 25 / 26),
        ("dictionary", "s", "BBB", 12, 1.0, 0, None, 25 / 24),
        ("valence", "s", "BBB", 12, 0.25, 0, None, 25 / 24),
        ("polarity", "s", "BBB", 12, 0.0, 0, None, 25 / 24),
    ],
    "repeated_message_effect": [
        (*DECEMBER, "AAA", 8, 1, 8, 2.0, 0.25),
        (*DECEMBER, "BBB", 12, 1, 12, 3.0, 0.25),
        (*JANUARY, "AAA", 4, 2, 3, 0.5, 0.0),
    ],
    "author_level_sentiment": [
        (*DECEMBER, "AAA", 8, 1, 1.0, 0.25),
        (*DECEMBER, "BBB", 12, 2, 0.75, 0.25),
        (*JANUARY, "AAA", 4, 2, 0.75, 0.0),
    ],
    "smoothing_sweep": [
        *(
            ("valence", "s", alpha, 2, 1.0, expected_valence_return(weight))
            for alpha, weight in WEIGHT_BY_SMOOTHING.items()
        ),
        *(("dictionary", "s", alpha, 1, 1.0, 0.0) for alpha in WEIGHT_BY_SMOOTHING),
    ],
    "selection_sweep": [
        (model, "s", min_mentions, top_k, *outcome)
        for model, outcome in (
            ("valence", (3, 2, DEFAULT_VALENCE_RETURN)),
            ("dictionary", (1, 1, 0.0)),
        )
        for min_mentions in (5, 10)
        for top_k in (5, 15, 30)
    ],
    "ranking_rule_returns": [
        ("s", "product", 3, 1.0, DEFAULT_VALENCE_RETURN),
        ("s", "mentions", 3, 1.0, expected_valence_return(0.40909)),
        ("s", "sentiment", 3, 1.0, expected_valence_return(0.5)),
    ],
    # AAA has only eight mentions as of the end of December.
    "lookahead_bias": [
        ("valence", "s", 3, 2, 2, DEFAULT_VALENCE_RETURN, -0.5),
        ("dictionary", "s", 1, 1, 1, 0.0, 0.0),
    ],
    "walk_forward_returns": [
        ("s", date(2024, 1, 1), "dictionary", 1.0, 1.0, 1.0, 10000.0),
        ("s", FEB_1, "valence", 1.0, 1.0, 0.5, 5000.0),
    ],
    "random_pick_test": [
        ("valence", "s", 2, DEFAULT_VALENCE_RETURN, -0.25, 1.0),
        ("dictionary", "s", 1, 0.0, 0.5, 1.0),
    ],
    "model_pick_overlap": [
        ("dictionary", "polarity", *DECEMBER, 1, 0, 0, 0.0, ["BBB"], []),
        ("dictionary", "valence", *DECEMBER, 1, 2, 1, 0.5, [], ["AAA"]),
        ("dictionary", "valence", *JANUARY, 0, 1, 0, 0.0, [], ["AAA"]),
        ("polarity", "valence", *DECEMBER, 0, 2, 0, 0.0, [], ["AAA", "BBB"]),
        ("polarity", "valence", *JANUARY, 0, 1, 0, 0.0, [], ["AAA"]),
    ],
    "model_score_agreement": [
        ("dictionary", "polarity", "s", 24, 11, 0, 13 / 24, None),
        (
            "dictionary",
            "valence",
            "s",
            24,
            13,
            0,
            12.5 / 24,
            17.5 / math.sqrt(191 * 5.75),
        ),
        ("polarity", "valence", "s", 24, 0, 0, 0.25, None),
        ("dictionary", "polarity", "t", 1, 0, 0, 1.0, None),
        ("dictionary", "valence", "t", 1, 0, 1, 1.25, None),
        ("polarity", "valence", "t", 1, 0, 0, 0.25, None),
    ],
    "archive_funnel": [
        (*DECEMBER, 20, 0, 0, 0, 0, 0, 20, 0),
        (*JANUARY, 4, 0, 0, 0, 0, 0, 4, 0),
        ("t", 2024, 1, 7, 0, 1, 1, 1, 3, 1, 1),
        (None, 2024, 1, 1, 1, 0, 0, 0, 0, 0, 0),
    ],
    "time_key_audit": [
        (*DECEMBER, 20, 0, 0, 0, 60),
        (*JANUARY, 4, 0, 0, 0, 60),
        ("t", 2024, 1, 4, 2, 1, 2, 86_401),
    ],
    "lexicon_coverage": [
        ("dictionary", "s", 24, 11, 0, 12, 1, 3, 2),
        ("valence", "s", 24, 0, 0, 23, 1, 3, 3),
        ("polarity", "s", 24, 24, 0, 0, 0, 3, 0),
        ("dictionary", "t", 1, 0, 0, 1, 0, 0, 0),
        ("valence", "t", 1, 0, 0, 0, 1, 0, 0),
        ("polarity", "t", 1, 1, 0, 0, 0, 0, 0),
    ],
    "lexicon_blind_spots": [
        ("s", *word, 1.04166667)
        for word in (("has", 1, 13), ("is", 2, 11), ("zorp", 3, 11))
    ],
    "dictionary_word_hits": [
        ("GAIN", True, False, 13, 0, 0),
        ("LOSS", False, True, 1, 1, 1),
    ],
    "ambiguous_symbols": [
        ("AAA", 0, 13, 1, 1 / 14, False),
        ("BBB", 12, 0, 0, 0.0, False),
    ],
    "learned_lexicon": [
        *(
            (word, 12, 0, math.log(13 / 14 * 3), word != "good")
            for word in ("bbb", "good", "gains")
        ),
        ("has", 12, 1, math.log(13 / 14 * 3 / 2), True),
    ],
    "scorer_accuracy": [
        *((model, "s", -1, 1, 1, 1, 1.0, 1.0) for model in ("dictionary", "valence")),
        *((model, "s", 0, 0, 0, 0, None, None) for model in ("dictionary", "valence")),
        *((model, "s", 1, 12, 12, 12, 1.0, 1.0) for model in ("dictionary", "valence")),
        ("polarity", "s", -1, 1, 0, 0, None, 0.0),
        ("polarity", "s", 0, 0, 13, 0, 0.0, None),
        ("polarity", "s", 1, 12, 0, 0, None, 0.0),
    ],
    "ticker_detection_accuracy": [
        ("BBB", 12, 12, 12, 12, 0, 1.0, 1.0),
        ("IT", 1, 1, 0, 0, 1, None, 0.0),
        (None, 13, 13, 12, 12, 1, 1.0, 12 / 13),
    ],
}

# AAA and BBB tie and reach ten mentions in every 7% sample, while CCC does not.
# The weights are 2,001 / 4,013 each for AAA and BBB, and 11 / 4,013 for CCC.
TIE_TABLES = {
    **LOOKUP_TABLES,
    "comments": comments(
        (2000, "stocks", JAN_2, "a", "BBB AAA gains"),
        (10, "stocks", JAN_2, "a", "CCC has gains"),
    ),
    "prices": make_price_rows(
        AAA={FEB_1: 10, FEB_29: 20},
        BBB={FEB_1: 10, FEB_29: 10},
        CCC={FEB_1: 10, FEB_29: 5},
        SPY={FEB_1: 10, FEB_29: 11},
    ),
}
TIE_RETURN = 0.49863 - 0.00274 / 2
TIE_RESULTS = {
    "sample_pick_stability": [
        ("stocks", 2024, 1, "AAA", 1, 20, 1, 1),
        ("stocks", 2024, 1, "BBB", 2, 20, 2, 2),
        ("stocks", 2024, 1, "CCC", 3, 0, None, None),
    ],
    "study_returns": [
        (
            "dictionary",
            "stocks",
            "SPY",
            FEB_1,
            FEB_29,
            TIE_RETURN,
            0.1,
            TIE_RETURN - 0.1,
        ),
        *(
            ("dictionary", "stocks", name, FEB_1, FEB_29, TIE_RETURN, None, None)
            for name in UNPRICED_BENCHMARKS
        ),
    ],
    "signal_return_correlation": [
        ("dictionary", "stocks", 2024, 1, 3, math.sqrt(3) / 2),
        *((model, "stocks", 2024, 1, 3, None) for model in ("valence", "polarity")),
    ],
}

EXAMPLES = [
    (MARKET_TABLES, MARKET_RESULTS),
    (HALF_YEAR_TABLES, HALF_YEAR_RESULTS),
    (FORUM_TABLES, FORUM_RESULTS),
    (TIE_TABLES, TIE_RESULTS),
]
EXPECTED = {name: rows for _, results in EXAMPLES for name, rows in results.items()}


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Run the selected reports concurrently on their example tables and yield futures keyed by report name."""
    selected_reports = {
        item.callspec.params["report"]
        for item in request.session.items
        if "report" in item.fixturenames
    }
    pool, futures = ThreadPoolExecutor(4), {}
    for rows_by_table, expected_results in EXAMPLES:
        folder = tmp_path_factory.mktemp("example")
        for name, schema in TABLES.items():
            write_parquet(
                folder / f"{name}.parquet", schema, rows_by_table.get(name, [])
            )
        for name in selected_reports.intersection(expected_results):
            futures[name] = pool.submit(
                lambda query, data_dir: query(spark, data_dir).toArrow(),
                QUERIES[name],
                str(folder),
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("report", EXPECTED)
def test_report_matches_hand_calculated_result(outcomes, report):
    assert_same_rows(outcomes[report].result(), EXPECTED[report])
