"""Filter, clean and sample comments. None of these transformations shuffle or deduplicate rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerchorus import defaults
from tickerchorus.functions.dates import (
    Month,
    parse_epoch_seconds,
    has_valid_month,
    in_period,
)
from tickerchorus.functions.numeric import is_sampled


@dataclass(frozen=True)
class CommentSelection:
    """A study's filter and sampling settings. ``communities=None`` selects all; ``fraction=1`` disables sampling."""

    communities: Sequence[str] | None = defaults.COMMUNITIES
    first_month: Month = defaults.FIRST_MONTH
    last_month: Month = defaults.LAST_MONTH
    fraction: float = defaults.SAMPLE_FRACTION
    seed: int = defaults.SAMPLE_SEED

    def __post_init__(self):
        if not 0 <= self.fraction <= 1:
            raise ValueError(
                f"The sample fraction must lie between 0 and 1, not {self.fraction}."
            )
        if tuple(self.first_month) > tuple(self.last_month):
            raise ValueError("The period ends before it starts.")


def has_usable_body(
    tombstones: Sequence[str] = defaults.TOMBSTONES,
    longer_than: int = defaults.SHORT_BODY_LENGTH,
) -> Column:
    """Check that ``body`` is non-null, is not a tombstone, and has an untrimmed length above ``longer_than``."""
    body = F.col("body")
    return body.isNotNull() & ~body.isin(*tombstones) & (F.length(body) > longer_than)


def has_valid_key() -> Column:
    """Check that the comment has a non-null ``subreddit`` and a valid month."""
    return F.col("subreddit").isNotNull() & has_valid_month()


def is_usable() -> Column:
    """Check that the comment has a valid key and a body usable for text processing."""
    return has_valid_key() & has_usable_body()


def has_known_author() -> Column:
    """Check that ``author`` is neither null nor the deleted-account placeholder."""
    return F.col("author").isNotNull() & (F.col("author") != defaults.DELETED_AUTHOR)


def filter_usable_comments(comments: DataFrame) -> DataFrame:
    """Filter to usable comments and add ``created_at``, which is null if ``created_utc`` is not epoch seconds."""
    return comments.filter(is_usable()).withColumn(
        "created_at", parse_epoch_seconds(F.col("created_utc"))
    )


def select_comments(
    archive: DataFrame, selection: CommentSelection = CommentSelection()
) -> DataFrame:
    """Filter the archive to usable comments in the selected communities and months, then sample them."""
    filtered = archive.filter(
        in_period(selection.first_month, selection.last_month) & is_usable()
    )
    if selection.communities is not None:
        filtered = filter_communities(filtered, selection.communities)
    return random_sample(filtered, selection.fraction, selection.seed)


def filter_communities(df: DataFrame, communities: Sequence[str]) -> DataFrame:
    """Filter to the given communities. Matching is case- and whitespace-sensitive."""
    return df.filter(F.col("subreddit").isin(list(communities)))


def random_sample(
    comments: DataFrame,
    fraction: float = defaults.SAMPLE_FRACTION,
    seed: int = defaults.SAMPLE_SEED,
) -> DataFrame:
    """Sample each row independently. Results are reproducible given the same files, settings and seed."""
    return (
        comments
        if fraction == 1
        else comments.sample(fraction=float(fraction), seed=seed)
    )


def in_keyed_sample(seed: Column, fraction: float) -> Column:
    """Check whether the row's ``comment_id`` is in the sample for the given seed."""
    return is_sampled(F.col("comment_id"), seed, fraction)


def keyed_sample(
    comments: DataFrame,
    fraction: float = defaults.SAMPLE_FRACTION,
    seed: int = defaults.SAMPLE_SEED,
) -> DataFrame:
    """Sample deterministically by ``comment_id``, independent of partitioning, row order and appended data.

    Duplicates of a comment are kept or dropped together, and a larger fraction returns a superset.
    """
    return comments.filter(in_keyed_sample(F.lit(seed), fraction))
