"""Registry of predefined queries, keyed by name for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickerchorus.plans import (
    crowd,
    deliveries,
    learned,
    panels,
    portfolios,
    streams,
    text,
    trials,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        text,
        panels,
        crowd,
        portfolios,
        trials,
        deliveries,
        streams,
        learned,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
