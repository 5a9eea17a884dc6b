"""Depth-limited MSD radix sort of the suffixes in one bucket."""

from __future__ import annotations

import numpy as np

from tickerchorus.llm import batches
from tickerchorus.llm.substrings.segments import Segments, sliding_uint64


def find_equal_suffixes(
    data: memoryview, positions: np.ndarray, group_ids: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``positions`` within their groups, most significant digit first, up to ``depth`` bytes.

    Each pass splits every group by its next digit, which is as many bytes as fit in a 64-bit key alongside the
    group id. A suffix in a singleton group has its final rank and is dropped. Returns the remaining positions, in
    suffix order, and their group ids. Each group contains exactly the occurrences of one window.
    """
    words = sliding_uint64(data)
    sorted_bytes = 0
    while sorted_bytes < depth and len(positions):
        digit_bytes = min(
            (63 - int(group_ids.max()).bit_length()) // 8, depth - sorted_bytes
        )
        keys = words[sorted_bytes:][positions].byteswap(inplace=True)
        keys >>= np.uint64(64 - 8 * digit_bytes)
        keys |= group_ids.astype(np.uint64) << np.uint64(8 * digit_bytes)
        # After the first pass the keys are nearly sorted, which the stable sort exploits.
        order = np.argsort(keys, stable=sorted_bytes > 0)
        is_group_start = batches.mark_run_starts(keys[order])
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        positions = positions[order[is_tied]]
        group_ids = np.cumsum(is_group_start[is_tied], dtype=np.int32)
        sorted_bytes += digit_bytes
    return positions, group_ids


def find_repeated_windows(
    segments: Segments, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start location and window count of each run of windows that also occur earlier in the corpus.

    Identical windows must be in segments with equal ``tags``, which serve as the leading radix digit.
    """
    data, offsets = batches.flatten_bytes(segments.data)
    window_counts = segments.windows
    suffixes = batches.concatenated_ranges(offsets[:-1], window_counts)
    positions, group_ids = find_equal_suffixes(
        data, suffixes, np.repeat(tags, window_counts), segments.depth
    )

    segment_ids = np.repeat(
        np.arange(len(window_counts), dtype=np.int32), np.diff(offsets)
    )
    ranks = (_corpus_ranks(segments.places) - offsets[:-1])[
        segment_ids[positions]
    ] + positions
    min_ranks = np.minimum.reduceat(
        ranks, np.flatnonzero(batches.mark_run_starts(group_ids))
    )
    repeats = np.sort(positions[ranks > min_ranks[group_ids - 1]])
    run_starts = np.flatnonzero(
        batches.mark_run_starts(repeats - np.arange(len(repeats)), segment_ids[repeats])
    )
    return segments.places_at(repeats[run_starts]), np.diff(
        run_starts, append=len(repeats)
    )


def _corpus_ranks(locations: np.ndarray) -> np.ndarray:
    """Encode each location as an integer sort key that preserves corpus order and increases by one per byte."""
    order = np.lexsort([locations["variant"], locations["document"]])
    doc_ranks = np.empty(len(locations), np.int64)
    doc_ranks[order] = np.cumsum(
        batches.mark_run_starts(
            locations["document"][order], locations["variant"][order]
        )
    )
    return (doc_ranks << 32) + locations["start"]
