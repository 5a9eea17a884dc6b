"""Spark job that finds and removes duplicate substrings.

Suffixes are sorted by anchor (their minimizer, see ``segments``) and then by their bytes, up to the minimum match
length. The shuffle is the first radix pass and partitions them into buckets by anchor; the remaining passes run in
memory, one bucket at a time.

Each bucket is subdivided into cells, and a preliminary count finds the skewed cells, which contain a frequent
anchor. Their suffixes are deferred and repartitioned by a longer anchor. The longest anchor is the whole window, so
any remaining skew comes from duplicates of one window, and each input chunk emits only its first occurrence.

Row order may change each time the input is read, so two jobs may chunk it differently. This is safe because a
window's cell depends only on its bytes, and one job handles all windows of a cell, both originals and duplicates.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerchorus.llm import batches
from tickerchorus.llm.frames import (
    MAX_BROADCAST_BYTES,
    iter_small_batches,
    text_or_empty,
)
from tickerchorus.llm.substrings.radix import find_repeated_windows
from tickerchorus.llm.substrings.segments import (
    LOCATION_DTYPE,
    Segments,
    pack_segments,
    unpack_segments,
)
from tickerchorus.runtime import materialize, get_shuffle_partitions

# Anchor length in each successive shuffle round, as a fraction of the window length.
ANCHOR_SHARES = (0.16, 0.7, 0.92, 1.0)
CELLS_PER_BUCKET = 32
# A cell is skewed if it would receive more than this many times its share of a full bucket.
SKEW_FACTOR = 4
SORT_BATCH_SIZE = 1 << 16
# Segment bytes that a task holds in memory at once while partitioning them.
DEALT_BYTES = 16 << 20

_DOCUMENT_KEY = ["document", "variant"]
_REPEATS_SCHEMA = "document long, variant int, start int, windows int"
_DEFERRED_SCHEMA = "document long, variant int, start int, data binary, windows int"
_LOADS_SCHEMA = "cell long, load long"
_BLOCKS_SCHEMA = "bucket int, block binary, copies binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: int, end: int>>, kept binary"
_RUN_DTYPE = np.dtype([("place", LOCATION_DTYPE), ("windows", "<i4")])


def remove_repeats(
    documents: DataFrame, min_bytes: int = 100, bucket_bytes: int = 32 << 20
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also starts earlier in the corpus.

    Corpus order is by ``doc_id`` and then byte offset. Matches are found in the original input, may overlap and
    never span documents. ``bucket_bytes`` controls memory use per task and does not affect the result.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal ``removed`` byte ranges (end exclusive)
    and the ``kept`` bytes, which may begin or end mid-character. Other columns are ignored. Null texts are treated
    as empty and null ids sort last. Rows with the same id and text count as one document and get the same result;
    different texts with the same id are ordered by a checksum. Empty input returns an empty result.
    """
    if min_bytes < 1 or bucket_bytes < 1:
        raise ValueError("min_bytes and bucket_bytes must be positive.")
    doc_id = F.col("doc_id").cast("long")
    data = text_or_empty().cast("binary")
    texts = documents.select(
        doc_id.alias("doc_id"),
        F.coalesce(doc_id, F.lit(2**63 - 1)).alias("document"),
        F.hash(data).alias("variant"),
        data.alias("data"),
    )
    segments = texts.filter(F.length("data") >= min_bytes).select(
        *_DOCUMENT_KEY, F.lit(0).alias("start"), "data"
    )
    repeats = _find_repeated_runs(segments, min_bytes, bucket_bytes)
    runs_by_doc = materialize(
        repeats.groupBy(_DOCUMENT_KEY).agg(
            F.collect_set(F.struct("start", "windows")).alias("runs")
        )
    )
    texts_with_runs = texts.join(runs_by_doc, _DOCUMENT_KEY, "left").select(
        "doc_id", "data", "runs"
    )
    return texts_with_runs.mapInArrow(
        partial(_remove_repeated_ranges, depth=min_bytes), _RESULT_SCHEMA
    )


def _find_repeated_runs(
    segments: DataFrame, depth: int, bucket_bytes: int
) -> DataFrame:
    """Find the runs of windows that have an earlier occurrence."""
    partitions = get_shuffle_partitions(segments.sparkSession)
    run_dfs = []
    for anchor_bytes in sorted(
        {math.ceil(fraction * depth) for fraction in ANCHOR_SHARES}
    ):
        num_suffixes = segments.agg(F.sum(F.length("data") - depth + 1)).first()[0] or 1
        capacity = bucket_bytes / _estimate_bytes_per_suffix(depth, anchor_bytes)
        shuffle = _SuffixShuffle(
            depth,
            anchor_bytes,
            buckets=partitions * math.ceil(num_suffixes / capacity / partitions),
        )
        if anchor_bytes < depth:
            loads = (
                segments.mapInArrow(shuffle.loads, _LOADS_SCHEMA)
                .groupBy("cell")
                .agg(F.sum("load").alias("load"))
            )
            skewed = materialize(
                loads.filter(
                    F.col("load") > SKEW_FACTOR * capacity / CELLS_PER_BUCKET
                ).select("cell")
            )
            if 8 * skewed.count() > MAX_BROADCAST_BYTES:
                # Too many skewed cells to broadcast, so defer all suffixes to the next anchor length.
                continue
            shuffle = replace(
                shuffle, crowded_cells=skewed.toArrow()["cell"].to_numpy()
            )
        blocks = segments.mapInArrow(shuffle.blocks, _BLOCKS_SCHEMA).repartitionById(
            partitions, "bucket"
        )
        repeats = blocks.sortWithinPartitions("bucket").mapInArrow(
            shuffle.repeats, _REPEATS_SCHEMA
        )
        run_dfs.append(materialize(repeats))
        # The repeats are checkpointed, so the shuffle files can be deleted to free space for the next round.
        repeats.rdd.cleanShuffleDependencies(blocking=True)
        if not len(shuffle.crowded_cells):
            break
        deferred = materialize(segments.mapInArrow(shuffle.held_back, _DEFERRED_SCHEMA))
        run_dfs.append(deferred.filter(F.isnull("data")).drop("data"))
        segments = deferred.filter(F.isnotnull("data")).drop("windows")
    return reduce(DataFrame.unionByName, run_dfs)


def _estimate_bytes_per_suffix(depth: int, anchor_bytes: int) -> float:
    """Estimate segment bytes per suffix: with ``n`` anchor positions per window, a run has about ``n / 2`` windows."""
    return 1 + (depth + LOCATION_DTYPE.itemsize) / ((depth - anchor_bytes + 2) / 2)


@dataclass(frozen=True)
class _SuffixShuffle:
    """Map-side and reduce-side logic for one shuffle of suffixes into ``buckets``."""

    depth: int
    anchor_bytes: int
    buckets: int
    crowded_cells: Sequence[int] = ()

    def loads(self, rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count the suffixes that each cell would receive."""
        for chunk in self._portions(rows):
            _, window_counts, anchors = chunk.anchor_runs(self.anchor_bytes)
            cells, cell_indices = np.unique(self._cell(anchors), return_inverse=True)
            yield pa.record_batch(
                {
                    "cell": cells,
                    "load": np.bincount(cell_indices, window_counts).astype(np.int64),
                }
            )

    def blocks(self, rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pack the segments of non-skewed cells by bucket. Known duplicates are shuffled as locations without text."""
        for segments, anchors, runs in self._distinct_segments(rows, crowded=False):
            buckets = self._cell(anchors) // CELLS_PER_BUCKET
            order = np.argsort(buckets, stable=True)
            bucket_starts = np.flatnonzero(batches.mark_run_starts(buckets[order]))
            packed = pack_segments(
                segments.take(order), anchors[order] >> 48, bucket_starts
            )
            records = [
                (bucket, block, None)
                for bucket, block in zip(buckets[order[bucket_starts]].tolist(), packed)
            ]
            if duplicates := runs.tobytes():
                records.append(
                    (zlib.crc32(duplicates) % self.buckets, None, duplicates)
                )
            record_type = pa.struct(
                {"bucket": pa.int32(), "block": pa.binary(), "copies": pa.binary()}
            )
            yield pa.RecordBatch.from_struct_array(pa.array(records, record_type))

    def held_back(self, rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the deferred segments of skewed cells, one per row. Known duplicates have null ``data``."""
        for segments, _, runs in self._distinct_segments(rows, crowded=True):
            window_counts = segments.windows.astype(np.int32)
            yield _locations_to_batch(
                segments.places,
                data=segments.data.cast(pa.binary()),
                windows=window_counts,
            )
            yield _locations_to_batch(
                runs["place"],
                data=pa.nulls(len(runs), pa.binary()),
                windows=runs["windows"],
            )

    def repeats(self, rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sort each bucket of a partition and yield its repeated windows."""
        records = (
            tuple(value.as_py() for value in record)
            for batch in rows
            for record in zip(*batch.columns)
        )
        for _, bucket_records in groupby(records, itemgetter(0)):
            blocks = []
            for _, block, duplicates in bucket_records:
                if block:
                    blocks.append(block)
                else:
                    runs = np.frombuffer(duplicates, _RUN_DTYPE)
                    yield _locations_to_batch(runs["place"], windows=runs["windows"])
            if blocks:
                yield from _sort_bucket(*unpack_segments(blocks, self.depth))

    def _cell(self, anchors: np.ndarray) -> np.ndarray:
        return (anchors % np.uint64(self.buckets * CELLS_PER_BUCKET)).astype(np.int64)

    def _is_crowded(self, anchors: np.ndarray) -> np.ndarray:
        return np.isin(self._cell(anchors), self.crowded_cells)

    def _portions(self, rows: Iterable[pa.RecordBatch]) -> Iterator[Segments]:
        max_windows = math.ceil(
            DEALT_BYTES / _estimate_bytes_per_suffix(self.depth, self.anchor_bytes)
        )
        for batch in rows:
            locations = np.rec.fromarrays(
                [batch[field].to_numpy() for field in LOCATION_DTYPE.names],
                dtype=LOCATION_DTYPE,
            )
            for chunk in Segments(
                np.asarray(locations), batch["data"], self.depth
            ).in_portions(max_windows):
                yield chunk.in_corpus_order()

    def _distinct_segments(
        self, rows: Iterable[pa.RecordBatch], crowded: bool
    ) -> Iterator[tuple[Segments, np.ndarray, np.ndarray]]:
        """Split each chunk by anchor and deduplicate it, keeping skewed cells if ``crowded`` and the rest otherwise.

        Yields the first occurrence of each distinct segment, their anchors, and the duplicate runs.
        """
        for chunk in self._portions(rows):
            positions, window_counts, anchors = chunk.anchor_runs(self.anchor_bytes)
            if not (mask := self._is_crowded(anchors) == crowded).any():
                continue
            positions = positions[mask]
            window_counts = window_counts[mask]
            anchors = anchors[mask]
            segments = chunk.cut(positions, window_counts)
            is_first, is_duplicate = segments.find_copies()
            runs = np.rec.fromarrays(
                [segments.places[is_duplicate], window_counts[is_duplicate]],
                dtype=_RUN_DTYPE,
            )
            yield segments.take(np.flatnonzero(is_first)), anchors[is_first], runs


def _sort_bucket(segments: Segments, tags: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sort a bucket by tag, the next radix digit, then find repeated windows in slices that fit the CPU cache."""
    order = np.argsort(tags, stable=True)
    tag_offsets = batches.counts_to_offsets(np.bincount(tags))
    for tag_slice in batches.slice_by_weight(
        np.bincount(tags, segments.windows), SORT_BATCH_SIZE
    ):
        if len(
            indices := order[tag_offsets[tag_slice.start] : tag_offsets[tag_slice.stop]]
        ):
            locations, window_counts = find_repeated_windows(
                segments.take(indices), tags[indices]
            )
            yield _locations_to_batch(locations, windows=window_counts.astype(np.int32))


def _locations_to_batch(
    locations: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        {**{field: locations[field] for field in LOCATION_DTYPE.names}, **columns}
    )


def _remove_repeated_ranges(
    rows: Iterable[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    """Merge each document's runs of repeated windows into byte ranges, and remove those ranges from the text."""
    ranges_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    for batch in iter_small_batches(rows, "data"):
        removed_ranges, deduped_texts = [], []
        for data, runs in zip(batch["data"].to_pylist(), batch["runs"]):
            spans = _merge_runs_into_ranges(runs.values, depth) if runs.is_valid else []
            bounds = [0, *(bound for span in spans for bound in span), len(data)]
            removed_ranges.append(spans)
            deduped_texts.append(
                b"".join(
                    data[start:end] for start, end in zip(bounds[::2], bounds[1::2])
                )
            )
        sizes = pc.binary_length(batch["data"]).cast(pa.int64())
        columns = [
            batch["doc_id"],
            sizes,
            pa.array(removed_ranges, ranges_type),
            pa.array(deduped_texts, pa.binary()),
        ]
        yield pa.record_batch(columns, ["doc_id", "n_bytes", "removed", "kept"])


def _merge_runs_into_ranges(runs: pa.StructArray, depth: int) -> list[tuple[int, int]]:
    starts, window_counts = (field.to_numpy() for field in runs.flatten())
    starts, ends = np.sort(starts), np.sort(starts + window_counts + depth - 1)
    has_gap = starts[1:] > ends[:-1]
    return list(
        zip(
            starts[np.append(True, has_gap)].tolist(),
            ends[np.append(has_gap, True)].tolist(),
        )
    )
