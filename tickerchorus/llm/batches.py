"""Array helpers for processing Arrow batches on executors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

# Lowercases ASCII letters, keeps digits and non-ASCII bytes, and replaces everything else with a space.
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``max_weight``. An oversized element gets its own slice."""
    cumulative_weights = np.cumsum(weights, dtype=np.int64)
    start = 0
    while start < len(cumulative_weights):
        preceding_weight = cumulative_weights[start - 1] if start else 0
        stop = max(
            int(
                np.searchsorted(
                    cumulative_weights, preceding_weight + max_weight, "right"
                )
            ),
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concatenated_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first row and each row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def flatten_bytes(values: pa.Array) -> tuple[memoryview, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets. The array must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return memoryview(data or b"")[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: bytes | memoryview, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated Unicode code points of all texts and their offsets."""
    return np.frombuffer("".join(texts).encode("utf-32-le"), "<u4"), counts_to_offsets(
        list(map(len, texts))
    )


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    """Group consecutive values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which every input bit affects every output bit."""
    mixed = values.astype(np.uint64, copy=False) * _GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(32)
    mixed *= _GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(29)
    return mixed


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window, using O(log ``window_size``) passes."""
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def hash_ngrams(values: np.ndarray, ngram_size: int, covered: int = 1) -> np.ndarray:
    """Hash every n-gram of ``ngram_size`` tokens. Each value represents ``covered`` tokens starting at its position."""
    hashes = values.astype(np.uint64, copy=False) * _GOLDEN_RATIO
    while covered < ngram_size:
        step = min(covered, ngram_size - covered)
        combined = hashes[:-step] >> np.uint64(29)
        combined ^= hashes[:-step]
        combined += hashes[step:]
        combined *= _GOLDEN_RATIO
        hashes, covered = combined, covered + step
    return hashes


def tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the words in all texts, and the word count of each text.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    """
    data, offsets = flatten_bytes(texts)
    normalized = to_binary_array(
        bytes(data).translate(_WORD_TRANSLATION_TABLE), offsets
    ).view(pa.large_string())
    tokens = pc.ascii_split_whitespace(normalized)
    is_non_empty = pc.binary_length(tokens.values).to_numpy() > 0
    return tokens.values.filter(is_non_empty), np.diff(
        counts_to_offsets(is_non_empty)[tokens.offsets.to_numpy()]
    )


def encode_words(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Encode each word as its one-based vocabulary index, or 0 if it is out of vocabulary."""
    return pc.index_in(words, value_set=vocabulary).fill_null(-1).to_numpy() + 1


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))
