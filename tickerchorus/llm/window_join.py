"""Winnowing implemented as a shuffle join, for benchmarks that are too large to broadcast.

A window's fingerprint is the minimum hash of its k-grams. The benchmark's fingerprints are inserted into a
fixed-size Bloom filter, which discards most corpus fingerprints map-side. The remaining fingerprints are expanded
to the text of their windows and joined to the benchmark windows. Identical windows have identical fingerprints,
so there are no false negatives; a saturated filter only increases the number of shuffled rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerchorus.llm import batches
from tickerchorus.llm.frames import map_texts, row_key
from tickerchorus.runtime import materialize

# Each 32-bit half of a fingerprint sets one bit in the Bloom filter.
_HALF_SHIFTS = (0, 32)
_HALF_MASK = 2**32 - 1
_WINDOWS_SCHEMA = (
    "array<struct<start: int, span: int, fingerprint: long, phrase: string>>"
)


def find_overlaps_by_join(
    documents: DataFrame, items: DataFrame, window: int, filter_bytes: int
) -> DataFrame:
    """Return ``key``, sorted ``hit_words`` and sorted ``item_ids`` for documents that share a window with an item.

    The corpus is scanned once, regardless of the number of benchmark items. The join key includes the window text,
    so a frequent k-gram alone produces no matches, and Spark can split partitions skewed by a frequent window.
    """
    item_windows = items.select(
        "item_id",
        F.inline(
            map_texts(partial(_extract_item_windows, window=window), _WINDOWS_SCHEMA)
        ),
    )
    item_windows = materialize(item_windows.drop("start").distinct())
    spans = item_windows.agg(F.collect_set("span")).first()[0] or [window]
    prefilter = partial(
        _extract_candidate_windows,
        spans=spans,
        bloom=_build_bloom_filter(item_windows, filter_bytes),
    )
    candidates = documents.select(
        row_key().alias("key"), F.inline(map_texts(prefilter, _WINDOWS_SCHEMA))
    )

    matches = F.collect_set(F.struct("start", "span"))
    word_positions = F.transform(
        matches,
        lambda match: F.sequence(match["start"], match["start"] + match["span"] - 1),
    )
    by_document = candidates.join(
        item_windows, ["fingerprint", "span", "phrase"]
    ).groupBy("key")
    return by_document.agg(
        F.sort_array(F.array_distinct(F.flatten(word_positions))).alias("hit_words"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )


def _build_bloom_filter(windows: DataFrame, size_bytes: int) -> np.ndarray:
    """Build a Bloom filter of 64-bit blocks. Executors merge the bits, so at most one row per block is collected."""
    blocks = np.zeros(max(size_bytes // 8, 1), np.int64)
    hashes = (
        F.shiftright("fingerprint", shift).bitwiseAND(_HALF_MASK)
        for shift in _HALF_SHIFTS
    )
    bit_indices = windows.select(
        F.explode(F.array(*(h % (64 * len(blocks)) for h in hashes))).alias("slot")
    )
    block_masks = (
        bit_indices.groupBy(F.shiftright("slot", 6))
        .agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))"))
        .toArrow()
    )
    blocks[block_masks.column(0).to_numpy()] = block_masks.column(1).to_numpy()
    return blocks


def _may_contain(bloom: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    bit_indices = np.stack(
        [fingerprints >> shift & _HALF_MASK for shift in _HALF_SHIFTS]
    ) % (64 * len(bloom))
    return (bloom[bit_indices >> 6] >> bit_indices % 64 & 1).all(axis=0)


def _extract_item_windows(texts: pa.Array, window: int) -> pa.Array:
    """Extract all windows from each benchmark item. An item shorter than ``window`` words forms a single window."""
    tokenized = _TokenizedTexts(texts)
    spans = np.minimum(tokenized.counts, window)[tokenized.owners]
    window_groups = (
        tokenized.windows(span) for span in np.unique(spans).tolist() or [window]
    )
    return tokenized.spelled(
        np.concatenate(
            [group[spans[group["first"]] == group["span"]] for group in window_groups]
        )
    )


def _extract_candidate_windows(
    texts: pa.Array, spans: Sequence[int], bloom: np.ndarray
) -> pa.Array:
    """Extract the windows of each document whose fingerprints pass the Bloom filter."""
    tokenized = _TokenizedTexts(texts)
    window_groups = map(tokenized.windows, spans)
    return tokenized.spelled(
        np.concatenate(
            [
                group[_may_contain(bloom, group["fingerprint"])]
                for group in window_groups
            ]
        )
    )


class _TokenizedTexts:
    """Flattened words of a text batch. ``counts`` is each text's word count; ``owners`` is each word's text index."""

    def __init__(self, texts: pa.Array):
        self._words, self.counts = batches.tokenize_words(texts)
        self._offsets = batches.counts_to_offsets(self.counts)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)
        encoded = self._words.dictionary_encode()
        unique_words = encoded.dictionary.cast(pa.large_binary()).to_pylist()
        self._hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_words), np.uint64
        )[encoded.indices.to_numpy()]

    def windows(self, span: int) -> np.ndarray:
        """Return the ``first`` word index, ``span`` and ``fingerprint`` of every ``span``-word window within a text."""
        ngram_size = (span + 1) // 2
        min_hashes = batches.sliding_minimum(
            batches.hash_ngrams(self._hashes, ngram_size), span - ngram_size + 1
        )
        starts = np.flatnonzero(
            np.arange(len(self.owners)) + span <= self._offsets[self.owners + 1]
        )
        # Remix the bits: minimum hashes are biased low and would cluster at one end of the Bloom filter.
        fingerprints = batches.mix64(min_hashes[starts]).view(np.int64)
        return np.rec.fromarrays(
            [starts, np.full(len(starts), span), fingerprints],
            names="first,span,fingerprint",
        )

    def spelled(self, windows: np.ndarray) -> pa.Array:
        """Group windows into one list per text, adding each window's space-joined words as ``phrase``."""
        order = np.argsort(windows["first"])
        starts, spans, fingerprints = (
            windows[field][order] for field in windows.dtype.names
        )
        text_indices = self.owners[starts]
        words = self._words.take(batches.concatenated_ranges(starts, spans)).cast(
            pa.string()
        )
        fields = {
            "start": (starts - self._offsets[text_indices]).astype(np.int32),
            "span": spans.astype(np.int32),
            "fingerprint": fingerprints,
            "phrase": pc.binary_join(batches.to_list_array(words, spans), " "),
        }
        window_counts = np.bincount(text_indices, minlength=len(self.counts))
        return batches.to_list_array(
            pa.record_batch(fields).to_struct_array(), window_counts
        )
