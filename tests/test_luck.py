"""Validate the randomization test against an exhaustive enumeration of random portfolios."""

from datetime import date
from itertools import permutations, product

import numpy as np
import pytest

from tests.support import table
from tickerchorus.reports.luck import random_pick_test
from tickerchorus.sources import schemas

GROWTH_BY_TICKER = {"A": 1.3, "B": 0.8, "C": 1.1, "D": 0.95, "E": 1.0}


def test_p_value_approximates_exact_value_and_is_deterministic(spark):
    candidates = [
        ("s", 2023, month, ticker)
        for month in (10, 11, 12)
        for ticker in [*GROWTH_BY_TICKER, "unpriced"]
    ]
    prices = [
        (date(*month, day), ticker, close)
        for month in ((2023, 11), (2023, 12), (2024, 1))
        for ticker, growth in GROWTH_BY_TICKER.items()
        for day, close in ((1, 1.0), (9, growth))
    ]
    holdings_by_month = {
        10: {"A": 1, "B": -1},
        11: {"A": 0.3, "B": 0.1, "D": 0.1, "unpriced": 0.5},
        12: {"C": 1, "A": None},
    }
    weights = [
        ("m", "s", 2023, month, *holding)
        for month, holdings in holdings_by_month.items()
        for holding in holdings.items()
    ]
    inputs = [
        (schemas.SIGNAL_KEY, candidates),
        (schemas.ALLOCATIONS, weights),
        (schemas.PRICES, prices),
    ]
    input_dfs = [table(spark, schema, rows) for schema, rows in inputs]

    november_pick_growth = [
        np.dot([0.6, 0.2, 0.2], sample)
        for sample in permutations(GROWTH_BY_TICKER.values(), 3)
    ]
    random_returns = (
        np.prod(list(product(november_pick_growth, GROWTH_BY_TICKER.values())), axis=1)
        - 1
    )
    observed_return = (0.6 * 1.3 + 0.2 * 0.8 + 0.2 * 0.95) * 1.1 - 1
    (result,) = random_pick_test(*input_dfs, draws=200_000).collect()
    assert result[:5] == (
        "m",
        "s",
        2,
        pytest.approx(observed_return),
        pytest.approx(random_returns.mean()),
    )
    assert result.p_value == pytest.approx(
        np.mean(random_returns >= observed_return - 1e-8), abs=0.004
    )
    assert random_pick_test(
        *(df.repartition(3) for df in input_dfs), draws=200_000
    ).collect() == [result]
