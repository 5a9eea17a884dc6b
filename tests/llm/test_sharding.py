"""Tests for shard assignment, checked against the optimal contiguous partitioning found by dynamic programming."""

import hashlib
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    load_fixture_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_data_folder
from tickerchorus.llm import queries, sharding


def min_shard_capacity(texts, shards):
    size_by_digest = Counter()
    for data in ((text or "").encode() for text in texts):
        size_by_digest[hashlib.sha256(data).digest()] += len(data) + 1
    min_capacity = prefix_sums = [
        0,
        *accumulate(size for _, size in sorted(size_by_digest.items())),
    ]
    for _ in range(shards - 1):
        min_capacity = [
            min(
                max(min_capacity[split], total - prefix_sums[split])
                for split in range(n + 1)
            )
            for n, total in enumerate(prefix_sums)
        ]
    return min_capacity[-1]


def assert_optimal(manifest, rows, shards):
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded_rows
    ]
    assert_same_rows(
        [(row.doc_id, row.size, row.text_crc32) for row in manifest], expected
    )
    rows_by_shard = defaultdict(list)
    for row in manifest:
        rows_by_shard[row.shard].append(row)
    assert set(rows_by_shard) == set(
        range(min(shards, len({data for _, data in encoded_rows})))
    )
    assert all(
        sorted(row.slot for row in shard) == list(range(len(shard)))
        for shard in rows_by_shard.values()
    )
    assert len({(row.text_crc32, row.shard) for row in manifest}) == len(
        {row.text_crc32 for row in manifest}
    )
    max_shard_size = max(
        sum(row.size for row in shard) for shard in rows_by_shard.values()
    )
    assert max_shard_size == min_shard_capacity([text for _, text in rows], shards)


def test_manifest_is_optimal(spark):
    manifest = queries.shard_manifest(spark, get_data_folder("sf0.001")).collect()
    assert_optimal(manifest, load_fixture_rows("documents", "doc_id", "text"), 8)
    assert {(row.law, row.grown_shard) for row in manifest} == {("bytes", None)}


@pytest.mark.parametrize("shards", [1, 3, 18])
def test_assignment_is_optimal_for_varying_shard_counts(spark, shards):
    rng = random.Random(shards)
    rows = [(n, generate_text(n % 70, rng.choice([1, 5, 40]))) for n in range(150)]
    assert_optimal(
        sharding.assign_shards(create_documents_df(spark, rows), shards).collect(),
        rows,
        shards,
    )


def test_handles_edge_cases_and_oversized_duplicate_group(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(7, generate_text(1, 50))] * 200,
        (None, "x"),
        (None, None),
    ]
    input_df = with_conflicting_columns(
        create_documents_df(spark, rows), "size", "shard", "offset", "digest", "range"
    )
    assert_optimal(sharding.assign_shards(input_df).collect(), rows, 8)


def test_balances_remaining_shards_when_one_third_of_rows_are_duplicates(spark):
    rows = [(n, generate_text(min(n, 200), 30)) for n in range(300)]
    manifest = sharding.assign_shards(create_documents_df(spark, rows)).collect()
    assert_optimal(manifest, rows, 8)
    *other_counts, largest_count = sorted(
        Counter(row.shard for row in manifest).values()
    )
    assert largest_count == 100 and max(other_counts) < 2 * 200 / 7


def test_fewer_distinct_texts_than_shards(spark):
    rows = [(1, "a"), (2, "b"), (3, "a"), (4, generate_text(1, 20))]
    assert_optimal(
        sharding.assign_shards(create_documents_df(spark, rows), 4).collect(), rows, 4
    )


def test_written_shards_match_manifest_regardless_of_input_partitioning(
    spark, tmp_path
):
    input_df = create_documents_df(
        spark, [(n, generate_text(n % 40, 20)) for n in range(100)]
    )
    sharding.write_shards(input_df.repartition(7), str(tmp_path / "shards"), 3)
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    written_rows = [
        (file.parent.name, doc_id)
        for file in files
        for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    manifest = sharding.assign_shards(input_df, 3).orderBy("shard", "slot").collect()
    assert written_rows == [(f"shard={row.shard}", row.doc_id) for row in manifest]


def test_empty_input(spark):
    assert sharding.assign_shards(create_documents_df(spark, [])).collect() == []
