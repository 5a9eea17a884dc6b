"""Helpers for array column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_sum(values: Column) -> Column:
    """Sum an array of doubles from left to right."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``func``.

    The optimizer may inline an ordinary column into a lambda, where it would be re-evaluated
    for every element, causing quadratic run time on long texts.
    """
    return F.transform(F.array(value), func)[0]
