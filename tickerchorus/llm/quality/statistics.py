"""Per-document text statistics and the features derived from them for outlier detection."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerchorus.functions.arrays import evaluate_once

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WINDOW_WORDS = 5

_COUNT_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_marks": r"[^\p{L}\s\p{M}\p{N}]",
    "n_letterless_words": r"(?<!\S)[^\s\p{L}]++(?!\S)",
}

# Maps each feature expression to its resolution, the scale at which differences are negligible. Features use
# variance-stabilizing transforms: arcsine square root for ratios and log for lengths.
FEATURE_RESOLUTIONS = {
    "ln(word_chars / n_words)": 0.04,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_capitals / word_chars))": 0.04,
    "asin(sqrt(n_marks / word_chars))": 0.03,
    "asin(sqrt(n_letterless_words / n_words))": 0.08,
    "asin(sqrt(n_doubled_words / n_words))": 0.05,
    "asin(sqrt(n_dup_lines / n_lines))": 0.15,
    "asin(sqrt(n_repeat_words / n_words))": 0.15,
}


def text_counts(text: Column) -> Column:
    """Return a struct of counts for a non-null text. Words are split on ASCII whitespace.

    ``word_chars`` counts code points in words, ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those
    that duplicate an earlier line. ``n_repeat_words`` counts words covered by any 5-gram that occurs more than
    once, and ``n_doubled_words`` counts words equal to the previous word.
    """

    def compute_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_doubled_words": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i - 1))
            ),
            "n_repeat_words": F.when(
                F.size(words) > WINDOW_WORDS, _count_repeated_words(words)
            ).otherwise(0),
            **{
                name: F.regexp_count(text, F.lit(pattern))
                for name, pattern in _COUNT_PATTERNS.items()
            },
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return evaluate_once(
        F.struct(words.alias("words"), lines.alias("lines")), compute_counts
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    A cheap sort by hash finds candidate duplicates. Only those are then sorted by text to rule out hash collisions.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + i] for i in range(WINDOW_WORDS)]

    # Pack the hash (high bits) and position (low bits) into one long so the first sort runs on primitives.
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
    packed_keys = F.transform(
        starts, lambda start: F.shiftleft(F.xxhash64(*get_ngram(start)), 32) + start
    )
    candidate_starts = F.transform(
        _filter_duplicate_keys(packed_keys, lambda key: F.shiftright(key, 32)),
        lambda key: key.bitwiseAND(2**31 - 1),
    )
    ngrams = F.transform(
        candidate_starts,
        lambda i: F.struct(
            F.concat_ws(" ", *get_ngram(i)).alias("words"), i.alias("start")
        ),
    )
    duplicate_starts = F.sort_array(
        _filter_duplicate_keys(ngrams, lambda entry: entry["words"])["start"]
    )

    def count_covered_words(positions: Column) -> Column:
        lengths = F.transform(
            positions,
            lambda start, i: F.least(
                F.get(positions, i + 1) - start, F.lit(WINDOW_WORDS)
            ),
        )
        return F.aggregate(lengths, F.lit(0).cast("long"), lambda acc, x: acc + x)

    return evaluate_once(duplicate_starts, count_covered_words)


def _filter_duplicate_keys(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries whose key occurs more than once. Sorting the entries must also order them by key."""

    def filter_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: key(entry).isin(
                *(key(F.get(sorted_entries, i + d)) for d in (-1, 1))
            ),
        )

    return evaluate_once(F.sort_array(entries), filter_adjacent_duplicates)
