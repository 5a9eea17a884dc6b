"""Resolve conflicting manual labels by majority vote."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Neutral, bullish, bearish. Neutral comes first so that it is predicted when a model has no evidence.
STANCES = (0, 1, -1)


def majority_labels(
    annotations_df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    classes: Sequence[object],
) -> DataFrame:
    """Return the most frequent of ``classes`` per key as ``label``. Duplicate rows count once; tied keys are dropped."""
    votes = F.array(
        *(F.count_if(F.col(label_col) == class_label) for class_label in classes)
    )
    max_votes = F.array_max("votes")
    return (
        annotations_df.filter(F.col(label_col).isin(*classes))
        .distinct()
        .groupBy(*keys)
        .agg(votes.alias("votes"))
        .filter(F.size(F.filter("votes", lambda count: count == max_votes)) == 1)
        .select(
            *keys,
            F.element_at(
                F.lit(list(classes)), F.array_position("votes", max_votes).cast("int")
            ).alias("label"),
        )
    )


def stance_labels(annotations_df: DataFrame) -> DataFrame:
    """Return the majority label per comment: bearish (-1), neutral (0) or bullish (1)."""
    return majority_labels(annotations_df, ["comment_id"], "stance", STANCES)


def sense_labels(annotations_df: DataFrame) -> DataFrame:
    """Return the majority label per comment and symbol: whether the symbol refers to the stock."""
    return majority_labels(
        annotations_df, ["comment_id", "symbol"], "is_stock", (False, True)
    )
