"""Pre-filter large tables with a Bloom filter to avoid shuffling rows whose keys cannot match."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
FILTER_WORDS = 1 << 20


def split_by_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str], words: int = FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key may be in ``other`` and definite non-matches.

    The keys are broadcast as a Bloom filter of bounded size. Its false positive rate grows with the
    number of keys, so the first DataFrame still needs an exact join.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.shiftrightunsigned(key_hash, 24) % words
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in range(0, 24, 6)
    )
    mask = reduce(
        Column.bitwiseOR,
        (
            F.call_function("shiftleft", F.lit(1).cast("long"), pos)
            for pos in bit_positions
        ),
    )
    bloom_filter = F.broadcast(
        other.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == F.col("_word")) & (
        F.bitwise_not("_bits").bitwiseAND(mask) == 0
    )
    return df.join(bloom_filter, might_contain, "left_semi"), df.join(
        bloom_filter, might_contain, "left_anti"
    )


def bloom_anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Anti-join ``df`` with ``other``, scanning ``df`` twice but shuffling only its Bloom filter matches."""
    candidates, unmatched = split_by_keys(df, other, keys)
    return candidates.join(other, list(keys), "left_anti").unionByName(unmatched)


def deduplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate like ``distinct``, rescanning ``df`` but shuffling only the keys and candidate duplicates."""
    candidates, unique_rows = split_by_keys(
        df, df.groupBy(*keys).count().filter("count > 1"), keys
    )
    return candidates.distinct().unionByName(unique_rows)
