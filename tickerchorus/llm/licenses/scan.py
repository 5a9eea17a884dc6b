"""Split texts into overlapping windows, retrieve candidate templates with MinHash LSH and verify by containment.

Templates are bucketed by length. A bucket with stride ``s`` holds templates of up to ``s`` shingles. Its windows
have length ``2 s`` and start every ``s``, so every occurrence falls entirely within some window. The containment
threshold gives a lower bound on a matching window's Jaccard similarity, which determines the number of bands.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerchorus.llm import batches
from tickerchorus.llm.frames import MAX_BROADCAST_BYTES, map_texts, with_struct_fields
from tickerchorus.llm.licenses.minhash import BandIndex, required_band_count
from tickerchorus.llm.licenses.templates import NOTICES

SHINGLE_WORDS = 3
WINDOWS_PER_BATCH = 256

# Each shingle packs its three token ids into one integer, so distinct token id sequences never collide.
_WORD_BITS = 21
_MATCHES_SCHEMA = "array<struct<license: string, containment: double, start_word: int, end_word: int>>"


@dataclass(frozen=True)
class ScanSettings:
    """A window matches if it contains at least ``min_containment`` of a template's distinct shingles.

    ``miss_probability`` is the maximum probability that LSH fails to retrieve such a match.
    """

    min_containment: float = 0.8
    miss_probability: float = 1e-6


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = NOTICES,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Add a ``licenses`` column of detected notices, each with its ``license``, ``containment`` and word range.

    ``templates`` are (license, text) pairs with at least three words of text. They are serialized with the query
    plan, so the corpus is not shuffled. Matching ignores case, punctuation and line breaks. Overlapping matches are
    resolved by highest containment, then longest span, which distinguishes license names that differ by one word.

    Null texts are treated as empty and have no notices. Rows are scanned independently. Input columns are preserved,
    except that an existing ``licenses`` column is replaced. Empty input gives an empty result.
    """
    return with_struct_fields(
        documents,
        F.struct(
            map_texts(LicenseScanner(templates, settings).scan, _MATCHES_SCHEMA).alias(
                "licenses"
            )
        ),
    )


class _Match(NamedTuple):
    license: str
    containment: float
    start_word: int
    end_word: int


def _shingles(numbers: np.ndarray) -> np.ndarray:
    """Pack every three consecutive token ids into an integer shingle."""
    numbers = numbers.astype(np.int64)
    return numbers[:-2] << 2 * _WORD_BITS | numbers[1:-1] << _WORD_BITS | numbers[2:]


class _LengthBucket:
    """Templates of similar length that share a window stride."""

    def __init__(
        self,
        stride: int,
        templates: Sequence[tuple[str, np.ndarray]],
        settings: ScanSettings,
    ):
        self._stride = stride
        self._min_containment = settings.min_containment
        self._licenses, self._sets = zip(*templates)
        self._shingles = np.unique(np.concatenate(self._sets))
        min_set_size = min(map(len, self._sets))
        self._least_shared = settings.min_containment * min_set_size
        min_similarity = self._least_shared / (
            2 * stride + min_set_size - self._least_shared
        )
        self._index = BandIndex(
            self._sets, required_band_count(min_similarity, settings.miss_probability)
        )

    def matches(self, shingles: np.ndarray) -> Iterator[_Match]:
        """Yield the matches in one text that meet the containment threshold."""
        padded = np.pad(shingles, (0, 2 * self._stride))
        windows, in_templates = (
            sliding_window_view(values, 2 * self._stride)[:: self._stride]
            for values in (padded, np.isin(padded, self._shingles))
        )
        # Windows with too few template shingles cannot match, so skip computing their MinHash signatures.
        candidate_windows = np.flatnonzero(
            in_templates.sum(axis=1) >= max(int(self._least_shared), 1)
        )
        for offset in range(0, len(candidate_windows), WINDOWS_PER_BATCH):
            batch_indices = candidate_windows[offset : offset + WINDOWS_PER_BATCH]
            for row, template in zip(*self._index.candidates(windows[batch_indices])):
                window = windows[batch_indices[row]].tolist()
                template_set = set(self._sets[template].tolist())
                if (
                    containment := len(template_set.intersection(window))
                    / len(template_set)
                ) >= self._min_containment:
                    start, last = batch_indices[row] * self._stride + np.array(
                        _find_min_covering_range(window, template_set)
                    )
                    yield _Match(
                        self._licenses[template],
                        containment,
                        start,
                        last + SHINGLE_WORDS,
                    )


def _find_min_covering_range(
    window: list[int], template_set: set[int]
) -> tuple[int, int]:
    """Return the inclusive bounds of the shortest range covering all distinct template shingles in the window."""
    last_seen, ranges = {}, []
    for position, shingle in enumerate(window):
        if shingle in template_set:
            last_seen.pop(shingle, None)
            last_seen[shingle] = position
            start = next(iter(last_seen.values()))
            ranges.append((-len(last_seen), position - start, start, position))
    return min(ranges)[2:]


class LicenseScanner:
    """In-memory search index over all license templates."""

    def __init__(self, templates: Sequence[tuple[str, str]], settings: ScanSettings):
        template_texts = pa.array([text.encode() for _, text in templates], pa.binary())
        words, counts = batches.tokenize_words(template_texts)
        self._vocabulary = words.unique()
        if (
            template_texts.nbytes > MAX_BROADCAST_BYTES
            or len(self._vocabulary) >= 1 << _WORD_BITS
        ):
            raise ValueError(
                "These templates are too large to travel with the plan; scan for them in parts."
            )
        if not len(counts) or counts.min() < SHINGLE_WORDS:
            raise ValueError(
                f"There must be templates, each of at least {SHINGLE_WORDS} words."
            )
        token_ids = np.split(
            batches.encode_words(words, self._vocabulary), np.cumsum(counts)[:-1]
        )
        by_stride = defaultdict(list)
        for (name, _), shingles in zip(templates, map(_shingles, token_ids)):
            by_stride[1 << (len(shingles) - 1).bit_length()].append(
                (name, np.unique(shingles))
            )
        self._classes = [
            _LengthBucket(stride, members, settings)
            for stride, members in by_stride.items()
        ]
        self._shingles = np.unique(np.concatenate(list(map(_shingles, token_ids))))

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the notices in each UTF-8 text. Texts without any template shingle cannot match and are skipped."""
        words, counts = batches.tokenize_words(texts)
        token_ids = batches.encode_words(words, self._vocabulary)
        offsets = batches.counts_to_offsets(counts)
        hit_positions = np.flatnonzero(
            batches.encode_words(
                pa.array(_shingles(token_ids)), pa.array(self._shingles)
            )
        )
        results = [[] for _ in counts]
        for row in np.unique(np.searchsorted(offsets, hit_positions, "right") - 1):
            shingles = _shingles(token_ids[offsets[row] : offsets[row + 1]])
            results[row] = _suppress_overlapping_matches(
                [
                    match
                    for bucket in self._classes
                    for match in bucket.matches(shingles)
                ],
                counts[row],
            )
        fields = zip(
            _Match._fields, (pa.string(), pa.float64(), pa.int32(), pa.int32())
        )
        return pa.array(results, pa.list_(pa.struct(fields)))


def _suppress_overlapping_matches(matches: list[_Match], words: int) -> list[_Match]:
    """Drop matches that are more than half covered by higher-ranked ones, and sort the rest by position."""
    is_covered, selected = np.zeros(words, bool), []
    for match in sorted(
        matches,
        key=lambda match: (
            -match.containment,
            match.start_word - match.end_word,
            match,
        ),
    ):
        if (
            span_coverage := is_covered[match.start_word : match.end_word]
        ).mean() <= 0.5:
            span_coverage[:] = True
            selected.append(match)
    return sorted(selected, key=lambda match: match.start_word)
