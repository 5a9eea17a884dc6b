"""Shuffle format for suffixes: segments packed into compressed blocks.

Only the first ``depth`` bytes of a suffix, its window, are compared. A window's anchor is its minimizer, the
smallest hash of its byte n-grams, so identical windows have the same anchor. Adjacent windows usually share an
anchor too, and a segment is the span of text covering such a run of windows. Shuffling segments transfers
about three bytes per suffix instead of ``depth``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from tickerchorus.llm import batches

# Start location of a window. Locations compare field by field; ``variant`` distinguishes texts that share an id.
LOCATION_DTYPE = np.dtype([("document", "<i8"), ("variant", "<i4"), ("start", "<i4")])

_HEADER_DTYPE = np.dtype([("place", LOCATION_DTYPE), ("length", "<i4"), ("tag", "<u2")])
_CACHED_WINDOWS = 1 << 15


@dataclass(frozen=True)
class Segments:
    """Document spans, each at least ``depth`` bytes long, and their start locations."""

    places: np.ndarray
    data: pa.Array
    depth: int

    @property
    def windows(self) -> np.ndarray:
        """The number of windows in each segment."""
        return pc.binary_length(self.data).to_numpy().astype(np.int64) - self.depth + 1

    def take(self, indices: np.ndarray) -> Segments:
        """Return the segments at the given row indices."""
        return Segments(self.places[indices], self.data.take(indices), self.depth)

    def in_corpus_order(self) -> Segments:
        """Return the segments sorted by location."""
        return self.take(
            np.lexsort([self.places[field] for field in reversed(LOCATION_DTYPE.names)])
        )

    def places_at(self, positions: np.ndarray) -> np.ndarray:
        """Convert window positions in the concatenated segment bytes to corpus locations."""
        _, offsets = batches.flatten_bytes(self.data)
        indices = np.searchsorted(offsets, positions, "right") - 1
        locations = self.places[indices]
        locations["start"] += positions - offsets[indices]
        return locations

    def cut(self, positions: np.ndarray, window_counts: np.ndarray) -> Segments:
        """Extract new segments that start at ``positions`` and span ``window_counts`` windows."""
        data = bytes(batches.flatten_bytes(self.data)[0])
        bounds = zip(
            positions.tolist(), (positions + window_counts + self.depth - 1).tolist()
        )
        segment_data = pa.array(
            [data[start:end] for start, end in bounds], pa.large_binary()
        )
        return Segments(self.places_at(positions), segment_data, self.depth)

    def in_portions(self, max_windows: int) -> Iterator[Segments]:
        """Yield all windows in chunks of at most ``max_windows``, splitting segments that exceed the limit."""
        for row_slice in batches.slice_by_weight(
            window_counts := self.windows, max_windows
        ):
            if window_counts[row_slice.start] <= max_windows:
                yield Segments(self.places[row_slice], self.data[row_slice], self.depth)
                continue
            for start in range(0, window_counts[row_slice.start], max_windows):
                location = self.places[row_slice].copy()
                location["start"] += start
                chunk_data = pc.binary_slice(
                    self.data[row_slice], start, start + max_windows + self.depth - 1
                )
                yield Segments(location, chunk_data, self.depth)

    def anchor_runs(
        self, anchor_bytes: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the position, window count and anchor of each run of windows that share an anchor."""
        data, offsets = batches.flatten_bytes(self.data)
        words = sliding_uint64(data)
        runs = []
        for start in range(0, len(data) - self.depth + 1, _CACHED_WINDOWS):
            count = min(_CACHED_WINDOWS, len(data) - self.depth + 1 - start)
            prefixes = words[start : start + count + self.depth - 1] << np.uint64(
                8 * max(8 - anchor_bytes, 0)
            )
            ngram_hashes = batches.hash_ngrams(prefixes, anchor_bytes, covered=8)
            anchors = batches.sliding_minimum(
                ngram_hashes, self.depth - anchor_bytes + 1
            )[:count]
            is_run_start = batches.mark_run_starts(anchors)
            is_run_start[
                offsets[slice(*np.searchsorted(offsets, [start, start + count]))]
                - start
            ] = True
            runs.append((np.flatnonzero(is_run_start) + start, anchors[is_run_start]))
        positions, anchors = map(np.concatenate, zip(*runs))
        segment_stops = (
            offsets[np.searchsorted(offsets, positions, "right")] - self.depth + 1
        )
        window_counts = (
            np.minimum(np.append(positions[1:], len(data)), segment_stops) - positions
        )
        is_valid = window_counts > 0
        return (
            positions[is_valid],
            window_counts[is_valid],
            batches.mix64(anchors[is_valid]),
        )

    def find_copies(self) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of first occurrences and of duplicates at later locations. Segments must be in corpus order."""
        content_ids = self.data.dictionary_encode().indices.to_numpy()
        is_first = batches.mark_run_starts(np.maximum.accumulate(content_ids))
        return is_first, self.places != self.places[is_first][content_ids]


def sliding_uint64(data: memoryview) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian integer, zero-padded at the end."""
    return np.ndarray(len(data), "<u8", b"".join([data, bytes(8)]), strides=(1,))


def pack_segments(
    segments: Segments, tags: np.ndarray, block_starts: np.ndarray
) -> Iterator[bytes]:
    """Compress segments and their 16-bit tags into blocks that begin at the row indices ``block_starts``."""
    data, offsets = batches.flatten_bytes(segments.data)
    headers = np.rec.fromarrays(
        [segments.places, np.diff(offsets), tags], dtype=_HEADER_DTYPE
    )
    # Integers compress best when transposed into byte planes.
    planes = np.frombuffer(headers, np.uint8).reshape(-1, _HEADER_DTYPE.itemsize).T
    compress = zstandard.ZstdCompressor(level=1).compress
    for start, end in pairwise([*block_starts.tolist(), len(tags)]):
        header = compress(planes[:, start:end].tobytes())
        yield len(header).to_bytes(4, "little") + header + compress(
            data[offsets[start] : offsets[end]]
        )


def unpack_segments(blocks: Sequence[bytes], depth: int) -> tuple[Segments, np.ndarray]:
    """Decompress blocks and return their concatenated segments and tags."""
    decompress = zstandard.ZstdDecompressor().decompress
    planes, data = [], []
    for block in blocks:
        header_end = 4 + int.from_bytes(block[:4], "little")
        planes.append(
            np.frombuffer(decompress(block[4:header_end]), np.uint8).reshape(
                _HEADER_DTYPE.itemsize, -1
            )
        )
        data.append(decompress(block[header_end:]))
    headers = np.frombuffer(np.hstack(planes).T.tobytes(), _HEADER_DTYPE)
    segment_data = batches.to_binary_array(
        b"".join(data), batches.counts_to_offsets(headers["length"])
    )
    return Segments(headers["place"].copy(), segment_data, depth), headers["tag"]
