"""Tests for exact substring deduplication, checked against a brute-force lookup of every byte window."""

import hashlib
import random
import re

import pyarrow as pa
import pytest
from pyspark import TaskContext

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    load_fixture_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_data_folder
from tickerchorus.llm import queries
from tickerchorus.llm.substrings import dedup, remove_repeats


def brute_force_substring_dedup(rows, depth):
    seen = set()
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - depth + 1):
            if (window := data[start : start + depth]) in seen:
                duplicate_mask[start : start + depth] = b"x" * depth
            seen.add(window)
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", duplicate_mask)
        ]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def test_report_matches_brute_force(spark):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_substring_dedup(
            load_fixture_rows("documents", "doc_id", "text", scale="sf0.01"), 100
        )
    ]
    assert_same_rows(
        queries.repeated_passages(spark, get_data_folder("sf0.01")), expected
    )


@pytest.mark.parametrize("depth", [1, 7, 20])
def test_short_windows_match_brute_force_on_small_alphabet(spark, depth):
    rng = random.Random(depth)
    texts = [
        "".join(rng.choices("a\x00é", [8, 1, 1], k=rng.randrange(120)))
        for _ in range(80)
    ]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS], -5))
    assert_same_rows(
        remove_repeats(create_documents_df(spark, rows), depth),
        brute_force_substring_dedup(rows, depth),
    )


def test_length_threshold_is_inclusive_and_matches_never_span_documents(spark):
    passage = generate_text(1, 40)[:100]
    rows = [
        (1, passage[:50]),
        (2, passage[50:]),
        (3, f"<{passage}>"),
        (4, f"[{passage[:99]}]"),
        (5, f"({passage})"),
    ]
    result = {
        row.doc_id: row.kept
        for row in remove_repeats(
            create_documents_df(spark, rows).coalesce(1)
        ).collect()
    }
    assert result == {**{doc_id: text.encode() for doc_id, text in rows}, 5: b"()"}


@pytest.mark.parametrize("broadcast_bytes", [10**6, 0])
def test_splitting_oversized_buckets_and_long_texts_preserves_results(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(dedup, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(dedup, "DEALT_BYTES", 40_000)
    shared_line = generate_text(0, 12)
    duplicate_text = generate_text(1, 60)
    texts = [
        *(
            f"{generate_text(n, 9)} {shared_line} {generate_text(n % 7, 9)}"
            for n in range(150)
        ),
        *[duplicate_text] * 80,
        generate_text(2, 3000) * 2,
    ]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    assert_same_rows(
        remove_repeats(create_documents_df(spark, rows), bucket_bytes=5000),
        brute_force_substring_dedup(rows, 100),
    )


@pytest.fixture
def ten_rows_per_batch(spark):
    config_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(config_key, "10")
    yield
    spark.conf.unset(config_key)


def test_deduplicates_skewed_input_with_nondeterministic_row_order(
    spark, ten_rows_per_batch
):
    def permute_rows(batches):
        arrow_table = pa.Table.from_batches(batches)
        permutation = random.Random(TaskContext.get().stageId()).sample(
            range(len(arrow_table)), len(arrow_table)
        )
        yield from arrow_table.take(permutation).to_batches()

    shared_passage = generate_text(0, 30)
    duplicate_text = generate_text(1, 60)
    texts = [
        *[duplicate_text] * 150,
        *(
            f"{generate_text(n, 20)} {shared_passage} {generate_text(n % 7, 9)}"
            for n in range(2, 152)
        ),
    ]
    rows = list(enumerate(texts))
    input_df = create_documents_df(spark, rows).coalesce(1)
    result_df = remove_repeats(
        input_df.mapInArrow(permute_rows, input_df.schema), bucket_bytes=20_000
    )
    assert_same_rows(result_df, brute_force_substring_dedup(rows, 100))


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    text = generate_text(1, 30)
    other_text = generate_text(2, 30)
    input_df = create_documents_df(
        spark,
        [
            (None, text),
            (1, text),
            (1, text),
            (1, other_text),
            (2, other_text),
            (None, None),
        ],
    )
    result_df = remove_repeats(
        with_conflicting_columns(input_df, "data", "start", "kept", "document")
    ).select("doc_id", "kept")
    unchanged_rows = [(1, text.encode()), (1, text.encode()), (1, other_text.encode())]
    assert_same_rows(result_df, [*unchanged_rows, (None, b""), (None, b""), (2, b"")])


def test_empty_input(spark):
    assert remove_repeats(create_documents_df(spark, [])).collect() == []
