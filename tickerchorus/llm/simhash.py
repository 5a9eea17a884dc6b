"""Near-duplicate detection using SimHash fingerprints (Charikar, STOC 2002).

Two fingerprints within Hamming distance ``r`` match on at least one of any ``r + 1`` disjoint bit blocks, so
fingerprints are bucketed by block and compared only within a bucket. The same argument applies recursively to a
bucket's remaining free bits. This splits oversized buckets without missing any match, regardless of the size of
the corpus or of a near-duplicate cluster.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerchorus.llm import batches
from tickerchorus.llm.bit_slices import find_hamming_pairs
from tickerchorus.llm.components import find_connected_components, reduce_to_star_edges
from tickerchorus.llm.frames import (
    broadcast_if_small,
    map_texts,
    row_key,
    temp_column_name,
)
from tickerchorus.runtime import materialize

SEED = 42
MAX_BUCKET_SIZE = 20_000
_BUCKET_KEY = ["free", "fixed"]


def fingerprint(shingle_words: int = 3, column: str = "text") -> Column:
    """Compute the SimHash of a text column as a signed 64-bit integer.

    Text is split on ASCII whitespace, and A-Z is lowercased. A bit is set if it is set in the XXH64 of more than
    half the shingles, counting duplicates. A text with fewer than ``shingle_words`` words is a single shingle; a
    text with no words hashes to zero.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    def hash_text(text: bytes) -> bytes:
        words = text.lower().split()
        shingles = zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)),
            np.uint64,
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(b"".join(map(hash_text, texts.to_pylist())), np.int64)
        )

    return map_texts(hash_batch, "long", column)


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its component.
    ``max_bucket`` limits the number of fingerprints compared in one bucket and does not affect the result.

    Null and empty texts have fingerprint zero and are matched like any other. Rows with a duplicate id are grouped
    by their own texts. A component with only null ids has a null ``component_id``. Other columns are ignored, and
    empty input returns an empty result.
    """
    rows = _compute_fingerprints(documents, shingle_words)
    members, representatives = _find_components(rows, max_distance, max_bucket)
    labeled = rows.join(members.join(representatives, "component"), "fingerprint")
    return labeled.select(
        F.col("row.id").alias("doc_id"),
        "fingerprint",
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep only the row with the smallest id in each ``find_near_duplicates`` component, with all its columns.

    Null ids sort last. Ties are broken by a checksum of the text, and among rows with the same id and text an
    arbitrary one is kept.
    """
    key = temp_column_name()
    _, representatives = _find_components(
        _compute_fingerprints(documents, shingle_words), max_distance, MAX_BUCKET_SIZE
    )
    distinct = documents.withColumn(key, row_key()).dropDuplicates([key])
    return distinct.join(
        representatives.select(F.col("leader").alias(key)), key, "left_semi"
    ).drop(key)


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    return materialize(
        documents.select(
            row_key().alias("row"), fingerprint(shingle_words).alias("fingerprint")
        )
    )


def _find_components(
    rows: DataFrame, radius: int, max_bucket: int
) -> tuple[DataFrame, DataFrame]:
    """Return each distinct fingerprint's ``component``, and each component's representative row key (``leader``)."""
    sort_key = F.struct(F.isnull("row.id").alias("unnamed"), "row")
    distinct = materialize(
        rows.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    labels = find_connected_components(
        build_fingerprint_edges(distinct.select("fingerprint"), radius, max_bucket)
    )
    members = distinct.join(
        labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = members.withColumn("component", F.coalesce("component", "fingerprint"))
    # The checkpoint hides the aggregate's partitioning, which lets Spark split a skewed join on a huge component.
    representatives = materialize(
        members.groupBy("component").agg(F.min("first")["row"].alias("leader"))
    )
    return members.drop("first"), representatives


def build_fingerprint_edges(
    fingerprints: DataFrame, radius: int = 3, max_bucket: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Build edges ``a > b`` with the same connectivity as linking all distinct fingerprints within ``radius`` bits."""
    if not 0 <= radius < 64:
        raise ValueError("The distance must be between 0 and 63 bits.")
    pending = fingerprints.withColumn("free", F.lit(-1).cast("long"))
    masks = [-1]
    bucketed_dfs = []
    while masks:
        rows = _split_buckets(pending, masks, radius)
        # A bucket with no more free bits than the radius cannot be split, and has at most 2 ** radius members.
        sizes = rows.filter(F.bit_count("free") > radius).groupBy(_BUCKET_KEY).count()
        oversized = materialize(sizes.filter(F.col("count") > max_bucket).drop("count"))
        num_oversized, masks = oversized.agg(
            F.count("*"), F.collect_set("free")
        ).first()
        if num_oversized:
            oversized = broadcast_if_small(oversized, 16 * num_oversized)
            pending = materialize(rows.join(oversized, _BUCKET_KEY, "left_semi"))
            rows = rows.join(oversized, _BUCKET_KEY, "left_anti")
        bucketed_dfs.append(rows)
    buckets = (
        reduce(DataFrame.unionByName, bucketed_dfs)
        .repartition(*_BUCKET_KEY)
        .sortWithinPartitions(_BUCKET_KEY)
    )
    return buckets.mapInArrow(
        partial(_find_bucket_edges, radius=radius), "a long, b long"
    )


def _split_buckets(rows: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """Explode each fingerprint into ``radius + 1`` buckets, each keyed on a different block of its free bits."""

    def build_submasks(mask: int) -> Column:
        bits = np.int64(1) << np.flatnonzero([mask >> bit & 1 for bit in range(64)])
        return F.lit(
            [mask ^ int(block.sum()) for block in np.array_split(bits, radius + 1)]
        ).cast("array<long>")

    submasks_by_mask = F.map_from_arrays(
        F.lit(masks).cast("array<long>"), F.array(*map(build_submasks, masks))
    )
    exploded = rows.select(
        "fingerprint", F.explode(submasks_by_mask[F.col("free")]).alias("free")
    )
    return exploded.withColumn(
        "fixed", F.col("fingerprint").bitwiseAND(F.bitwise_not("free"))
    )


def _find_bucket_edges(
    rows: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Compare fingerprints within each bucket, and emit a spanning forest instead of all matching pairs."""
    for fingerprints, is_bucket_start in _rebatch_by_bucket(rows):
        bucket_starts = np.flatnonzero(is_bucket_start)[np.cumsum(is_bucket_start) - 1]
        a = b = fingerprints[:0]
        for left, right in find_hamming_pairs(
            fingerprints.view(np.uint64), bucket_starts, radius
        ):
            a, b = reduce_to_star_edges(
                np.append(a, fingerprints[left]), np.append(b, fingerprints[right])
            )
        yield pa.record_batch({"a": a, "b": b})


def _rebatch_by_bucket(
    rows: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Realign sorted batches to bucket boundaries, yielding the fingerprints and a boolean mask of bucket starts."""
    buffer = np.empty((3, 0), np.int64)
    for batch in rows:
        buffer = np.hstack(
            [buffer, [batch[name].to_numpy() for name in ("fingerprint", *_BUCKET_KEY)]]
        )
        is_bucket_start = batches.mark_run_starts(*buffer[1:])
        if last_start := np.flatnonzero(is_bucket_start).max(initial=0):
            yield buffer[0, :last_start], is_bucket_start[:last_start]
            buffer = buffer[:, last_start:]
    if buffer.size:
        yield buffer[0], batches.mark_run_starts(*buffer[1:])
