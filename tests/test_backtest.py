"""Test the backtest against worked examples and a day-by-day reference implementation."""

import math
import random
from datetime import date

import pytest

from tests.support import assert_same_rows, table
from tickerchorus.operators.backtest import Backtest
from tickerchorus.operators.comparison import compare_to_benchmarks
from tickerchorus.operators.prices import compute_forward_trade_prices
from tickerchorus.sources import schemas

DATES = [date(2024, 2, 1), date(2024, 2, 29), date(2024, 3, 1), date(2024, 3, 28)]
CLOSES = [
    *zip(DATES, ["AAA"] * 4, (10, 11, 13, 14)),
    *zip(DATES, ["BBB"] * 4, (20, 19, 20, 21)),
]
WEIGHTS = [
    ("m", "s", 2024, *row)
    for row in ((1, "AAA", 0.6), (1, "BBB", 0.4), (2, "aaa", 50), (2, "BBB", 50))
]


def make_backtest(spark, weights, closes, **options):
    return Backtest(
        table(spark, schemas.ALLOCATIONS, weights),
        table(spark, schemas.PRICES, closes),
        **options
    )


def values(curves_df):
    return [row.value for row in sorted(curves_df.collect())]


def test_capital_rolls_forward_ignoring_price_changes_between_months(spark):
    assert values(make_backtest(spark, WEIGHTS, CLOSES * 2).curves()) == pytest.approx(
        [10000, 10400, 10400, 11060]
    )


@pytest.mark.parametrize(
    "missing, expected",
    [
        ("zero", [6000, 6600, 6600, 7018.8462]),
        ("renormalize", [10000, 11000, 11000, 11698.0769]),
    ],
)
def test_missing_entry_price_follows_policy(spark, missing, expected):
    closes = [row for row in CLOSES if row[:2] != (DATES[0], "BBB")]
    assert values(
        make_backtest(spark, WEIGHTS, closes, missing=missing).curves()
    ) == pytest.approx(expected)


@pytest.mark.parametrize("lag, months", [(None, [2, 3]), (1, [1, 3])])
def test_lag_handles_year_boundary_and_skipped_month(spark, lag, months):
    weights = [("m", "s", 2023, 12, "AAA", 1), ("m", "s", 2024, 2, "AAA", 1)]
    schedule = sorted(
        make_backtest(spark, weights, CLOSES, lag_months=lag).schedule().collect()
    )
    assert [row.trade_month for row in schedule] == [
        date(2024, month, 1) for month in months
    ]


def test_rejects_unknown_missing_price_policy(spark):
    with pytest.raises(ValueError, match="missing"):
        make_backtest(spark, WEIGHTS, CLOSES, missing="skip")


def reference_backtest(signals, closes, fill_gaps):
    """Simulate one portfolio in 2024, tracking shares and cash. ``signals`` maps months to weights by ticker."""
    signal_tickers = {ticker for weights in signals.values() for ticker in weights}
    known_tickers = {ticker for _, ticker, _ in closes}
    quotes = {
        (day, ticker): close
        for day, ticker, close in closes
        if ticker in signal_tickers and close and close > 0
    }
    months, capital, curve = sorted(signals), 10000.0, {}
    for month, trade_month in zip(months, [*months[1:], months[-1] + 1]):
        trading_days = sorted({day for day, _ in quotes if day.month == trade_month})
        if not trading_days:
            continue
        tradable_weights = {
            ticker: weight
            for ticker, weight in signals[month].items()
            if ticker in known_tickers
        }
        entry_weights = {
            ticker: weight
            for ticker, weight in tradable_weights.items()
            if (trading_days[0], ticker) in quotes
        }
        total_weight = sum((entry_weights if fill_gaps else tradable_weights).values())
        shares = {
            ticker: capital * weight / total_weight / quotes[trading_days[0], ticker]
            for ticker, weight in entry_weights.items()
        }
        cash, valuation_prices = (capital if fill_gaps and not shares else 0.0), {}
        for day in trading_days:
            daily_closes = {
                ticker: quotes[day, ticker]
                for ticker in shares
                if (day, ticker) in quotes
            }
            valuation_prices = (
                valuation_prices | daily_closes if fill_gaps else daily_closes
            )
            capital = curve[day] = cash + sum(
                shares[ticker] * close for ticker, close in valuation_prices.items()
            )
    return curve


@pytest.mark.parametrize("missing", ["zero", "renormalize"])
def test_random_portfolios_match_reference_backtest(spark, missing):
    rng = random.Random(7)
    closes = [
        (
            date(2024, month, day),
            ticker,
            rng.choices([rng.uniform(5, 50), None, math.nan, 0.0], [17, 1, 1, 1])[0],
        )
        for ticker in "ABCDEF"
        for month in (1, 2, 3, 4, 6, 7, 8)
        for day in (1, 2, 15, 28)
        if rng.random() > 0.1
    ]
    portfolios = {
        str(index): {
            month: {
                ticker: rng.uniform(-0.3, 1)
                for ticker in rng.sample("ABCDEFXY", rng.randint(1, 5))
            }
            for month in rng.sample(range(1, 9), rng.randint(1, 7))
        }
        for index in range(40)
    }
    weights = [
        ("m", name, 2024, month, ticker, weight)
        for name, signals in portfolios.items()
        for month, ticker_weights in signals.items()
        for ticker, weight in ticker_weights.items()
    ]
    expected = [
        ("m", name, day, value)
        for name, signals in portfolios.items()
        for day, value in reference_backtest(
            signals, closes, missing == "renormalize"
        ).items()
    ]
    assert_same_rows(
        make_backtest(spark, weights, closes, missing=missing).curves(), expected
    )


def test_series_without_initial_level_is_not_rebased(spark):
    first_day, second_day = DATES[:2]
    points = [
        ("m", "early", first_day, 50.0),
        ("m", "early", second_day, 75.0),
        ("m", "late", second_day, 10.0),
    ]
    curves_df = table(
        spark, "model string, subreddit string, date date, value double", points
    )
    closes = [
        (first_day, "UP", 2),
        (second_day, "UP", 4),
        (DATES[2], "UP", 9),
        (second_day, "GAP", 3),
    ]
    prices_df = table(spark, schemas.PRICES, closes)
    assert_same_rows(
        compare_to_benchmarks(curves_df, prices_df, ["UP", "GAP", "NONE"]).select(
            "series", "level", "rebased"
        ),
        [
            *[
                ("early", 50.0, 1.0),
                ("early", 75.0, 1.5),
                ("late", None, None),
                ("late", 10.0, None),
            ],
            *[
                ("UP", 2.0, 1.0),
                ("UP", 4.0, 2.0),
                ("GAP", None, None),
                ("GAP", 3.0, None),
            ],
            *[("NONE", None, None)] * 2,
        ],
    )


def test_trade_enters_after_signal_date_within_one_week(spark):
    prices_df = table(
        spark,
        schemas.PRICES,
        [(date(2024, 1, day), "A", day) for day in (10, 11, 25, 26)],
    )
    trade_prices = {
        row.date.day: (row.entry_price, row.exit_price)
        for row in compute_forward_trade_prices(prices_df, holding_days=1).collect()
    }
    assert trade_prices == {
        **dict.fromkeys(range(3, 10), (10, 11)),
        10: (11, 25),
        **dict.fromkeys(range(18, 25), (25, 26)),
    }
