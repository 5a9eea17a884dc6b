"""Find benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

Both sides keep only the minimum k-gram hash of each sliding window. A shared span of at least one window selects
the same k-gram on both sides, so the fingerprint join has no false negatives. Each candidate pair is then extended
word by word, which makes the result exact. Small benchmarks use a map-side join that avoids shuffling the corpus;
larger ones fall back to ``window_join``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerchorus.llm import batches
from tickerchorus.llm.frames import (
    MAX_BROADCAST_BYTES,
    map_texts,
    row_key,
    text_or_empty,
    temp_column_name,
    with_struct_fields,
)
from tickerchorus.llm.window_join import find_overlaps_by_join
from tickerchorus.runtime import materialize

PAIRS_PER_BATCH = 1 << 18
_HIT_COLUMNS = ("hit_words", "item_ids")
_CONTAMINATION_SCHEMA = (
    "struct<n_words: long, hit_words: array<int>, item_ids: array<string>>"
)


def mark_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_index_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` (sorted word positions) and ``item_ids`` (sorted matching ids, as strings).

    A word is a hit if it is part of a match with ``window`` consecutive words of a benchmark item, or with all of
    a shorter item. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    Benchmarks of up to ``max_index_bytes`` are broadcast. Larger ones use a shuffle join with a prefilter of that
    size, which gives the same result.

    Null texts have no words, and items without words never match. Null item ids become empty strings, and
    duplicate ids are listed once. Each document is matched on its text alone. Input columns are preserved unless
    they share a name with an output column. An empty benchmark gives no hits, and an empty corpus gives no rows.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    items = benchmark.select(
        text_or_empty("item_id").alias("item_id"),
        text_or_empty().cast("binary").alias("text"),
    )
    item_bytes = (
        items.agg(F.sum(F.octet_length("item_id") + F.length("text") + 1)).first()[0]
        or 0
    )
    if item_bytes <= max_index_bytes:
        return with_struct_fields(
            documents,
            map_texts(
                _BenchmarkIndex(items.collect(), window).search, _CONTAMINATION_SCHEMA
            ),
        )
    word_counts_df = with_struct_fields(
        documents, map_texts(_BenchmarkIndex([], window).search, _CONTAMINATION_SCHEMA)
    )
    return _with_hits(
        word_counts_df, find_overlaps_by_join(documents, items, window, max_index_bytes)
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the rows where ``mark_contamination`` finds no hits, with their original columns."""
    marked = mark_contamination(
        documents.select("doc_id", "text", F.struct("*").alias("row")),
        benchmark,
        window,
    )
    return marked.filter(F.size("hit_words") == 0).select("row.*")


def _with_hits(documents: DataFrame, hits: DataFrame) -> DataFrame:
    """Left join ``hits`` on the row key to populate the hit columns. Unmatched rows keep their empty arrays."""
    key = temp_column_name()
    hit_struct = temp_column_name()
    hits = materialize(
        hits.select(F.col("key").alias(key), F.struct(*_HIT_COLUMNS).alias(hit_struct))
    )
    hit_columns = {
        name: F.coalesce(F.col(hit_struct)[name], name) for name in _HIT_COLUMNS
    }
    return (
        documents.withColumn(key, row_key())
        .join(hits, key, "left")
        .withColumns(hit_columns)
        .drop(key, hit_struct)
    )


def winnow(tokens: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and hash of the leftmost minimum-hash k-gram in each window of ``span`` words."""
    ngram_size = (span + 1) // 2
    hashes = batches.hash_ngrams(tokens, ngram_size)
    low_mask = np.uint64(2**32 - 1)
    minima = batches.sliding_minimum(
        hashes & ~low_mask | np.arange(len(hashes), dtype=np.uint64),
        span - ngram_size + 1,
    )
    positions = (minima[batches.mark_run_starts(minima)] & low_mask).astype(np.int64)
    return positions, hashes[positions]


class _TokenStream:
    """Concatenated token ids of multiple texts, with the ``gap`` sentinel as separator and as padding at both ends."""

    def __init__(
        self, token_ids: np.ndarray, counts: np.ndarray, gap: int, margin: int
    ):
        self.starts = batches.counts_to_offsets(counts + 1) + margin
        self.words = np.full(self.starts[-1] + margin, gap, np.int32)
        self.words[batches.concatenated_ranges(self.starts[:-1], counts)] = token_ids

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, "right") - 1


class _FingerprintIndex:
    """Index of winnowed fingerprints for the benchmark items with a window size of ``span`` words."""

    def __init__(
        self, token_ids: np.ndarray, counts: np.ndarray, items: np.ndarray, span: int
    ):
        self.span, self.items = span, items
        self.stream = _TokenStream(token_ids, counts, gap=-1, margin=span)
        positions, hashes = winnow(self.stream.words, span)
        order = np.argsort(hashes)
        self.positions = positions[order]
        self.hashes = hashes[order]

    def shared_spans(
        self, words: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Match and extend fingerprints, yielding bounded batches of (starts, stops, items) for spans in ``words``."""
        positions, hashes = winnow(words, self.span)
        lower_bounds = np.searchsorted(self.hashes, hashes)
        matched = np.flatnonzero(self.hashes.take(lower_bounds, mode="clip") == hashes)
        positions = positions[matched]
        lower_bounds = lower_bounds[matched]
        match_counts = (
            np.searchsorted(self.hashes, hashes[matched], "right") - lower_bounds
        )
        for chunk in batches.slice_by_weight(match_counts, PAIRS_PER_BATCH):
            doc_pos = np.repeat(positions[chunk], match_counts[chunk])
            item_pos = self.positions[
                batches.concatenated_ranges(lower_bounds[chunk], match_counts[chunk])
            ]
            starts = doc_pos - self._agreement(
                words, doc_pos, item_pos, range(-1, -self.span, -1)
            )
            stops = doc_pos + self._agreement(
                words, doc_pos, item_pos, range(self.span)
            )
            is_hit = stops - starts >= self.span
            yield starts[is_hit], stops[is_hit], self.items[
                self.stream.text_at(item_pos[is_hit])
            ]

    def _agreement(
        self,
        words: np.ndarray,
        doc_pos: np.ndarray,
        item_pos: np.ndarray,
        offsets: range,
    ) -> np.ndarray:
        """Count the matching words along ``offsets`` for each position pair, up to the first mismatch."""
        is_matching = np.ones(len(doc_pos), bool)
        match_lengths = np.zeros(len(doc_pos), np.int64)
        for offset in offsets:
            is_matching &= (
                words[doc_pos + offset] == self.stream.words[item_pos + offset]
            )
            match_lengths += is_matching
        return match_lengths


class _BenchmarkIndex:
    """In-memory search index over a set of benchmark items."""

    def __init__(self, items: Sequence[tuple[str, bytes]], window: int):
        self.window = window
        self.ids = pa.array(sorted({item_id for item_id, _ in items}), pa.string())
        id_indices = (
            batches.encode_words(
                pa.array([item_id for item_id, _ in items], pa.string()), self.ids
            )
            - 1
        )
        words, counts = batches.tokenize_words(
            pa.array([text for _, text in items], pa.binary())
        )
        self.vocabulary = words.unique()
        token_ids = batches.encode_words(words, self.vocabulary)
        spans = np.minimum(counts, window)
        self.tables = []
        for span in np.unique(spans[spans > 0]).tolist():
            mask = spans == span
            self.tables.append(
                _FingerprintIndex(
                    token_ids[np.repeat(mask, counts)],
                    counts[mask],
                    id_indices[mask],
                    span,
                )
            )

    def search(self, texts: pa.Array) -> pa.Array:
        words, counts = batches.tokenize_words(texts)
        stream = _TokenStream(
            batches.encode_words(words, self.vocabulary),
            counts,
            gap=0,
            margin=self.window,
        )
        is_hit = np.zeros(len(stream.words), bool)
        pairs = np.empty(0, np.int64)
        for table in self.tables:
            for starts, stops, items in table.shared_spans(stream.words):
                is_hit[batches.concatenated_ranges(starts, stops - starts)] = True
                pairs = np.union1d(pairs, stream.text_at(starts) << 32 | items)
        positions = np.flatnonzero(is_hit)
        doc_indices = stream.text_at(positions)
        word_offsets = (positions - stream.starts[doc_indices]).astype(np.int32)
        hit_words = batches.to_list_array(
            word_offsets, np.bincount(doc_indices, minlength=len(texts))
        )
        item_ids = batches.to_list_array(
            self.ids.take(pairs % 2**32), np.bincount(pairs >> 32, minlength=len(texts))
        )
        return pa.StructArray.from_arrays(
            [pa.array(counts), hit_words, item_ids], ["n_words", *_HIT_COLUMNS]
        )
