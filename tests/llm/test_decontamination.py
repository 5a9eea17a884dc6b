"""Tests for winnowing-based benchmark decontamination, checked against a brute-force n-gram lookup."""

import hashlib
import random
import re
from collections import defaultdict

import duckdb
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    load_fixture_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_data_folder, get_physical_plan, table
from tickerchorus.llm import queries, statements
from tickerchorus.llm.decontamination import drop_contaminated, mark_contamination

BENCHMARK_SCHEMA = "item_id long, text string"
RESULT_COLUMNS = ["n_words", "hit_words", "item_ids"]
# Window lengths and broadcast limits. The small limits force the join path; 8 bytes also saturates its filter.
WINDOW_AND_INDEX_SIZES = [(10, 10**6), (10, 600), (5, 10**6), (5, 8), (1, 10**6)]


def tokenize(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(rows, items, window=10):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index[words[start : start + window]].add(
                "" if item_id is None else str(item_id)
            )
    lengths = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if matched_ids := ngram_index.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    item_ids |= matched_ids
        yield doc_id, len(words), sorted(hit_positions), sorted(item_ids)


def test_report_matches_brute_force(spark):
    rows = load_fixture_rows("documents", "doc_id", "text", scale="sf0.01")
    expected = [
        (
            doc_id,
            n_words,
            len(hits),
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            bool(hits),
        )
        for doc_id, n_words, hits, item_ids in brute_force_contamination(
            rows, load_fixture_rows("benchmark", "item_id", "text", scale="sf0.01")
        )
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(
        queries.benchmark_overlap(spark, get_data_folder("sf0.01")), expected
    )


def test_report_matches_reference_sql(spark):
    data_dir = get_data_folder("sf0.01")
    conn = duckdb.connect()
    for name in ("documents", "benchmark"):
        conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    expected = conn.sql(statements.BENCHMARK_OVERLAP)
    report_df = queries.benchmark_overlap(spark, data_dir)
    assert report_df.columns == expected.columns
    assert_same_rows(report_df, expected.fetchall())


@pytest.mark.parametrize(("window", "max_index_bytes"), WINDOW_AND_INDEX_SIZES)
def test_broadcast_and_join_paths_handle_varying_item_lengths(
    spark, window, max_index_bytes
):
    rng = random.Random(window)

    def random_text(n_words):
        return "".join(
            rng.choice(["a", "A", "é"]) + rng.choice([" ", ", ", "_"])
            for _ in range(n_words)
        )

    items = [
        *((n % 25, random_text(6 + n % 14)) for n in range(40)),
        (None, "two words"),
        (90, "X"),
        (91, None),
        (92, "?!"),
    ]
    rows = [
        *enumerate([*(random_text(n) for n in range(60)), *EDGE_CASE_TEXTS]),
        (None, random_text(40)),
        (1, "x"),
        (1, "x"),
    ]
    marked_df = mark_contamination(
        create_documents_df(spark, rows),
        table(spark, BENCHMARK_SCHEMA, items),
        window,
        max_index_bytes,
    )
    assert_same_rows(
        marked_df.drop("text"), brute_force_contamination(rows, items, window)
    )


def test_keeps_nine_word_overlap_and_scans_once_without_shuffle(spark):
    item_words = generate_text(1, 30).split()
    rows = [
        (1, " ".join(item_words[3:13])),
        (2, " ".join(item_words[3:12])),
        (3, " ".join(item_words[12:20])),
        (4, None),
    ]
    input_df = with_conflicting_columns(
        table(spark, "doc_id long, text string", rows), "hit_words", "row", "n_words"
    )
    clean_df = drop_contaminated(
        input_df, table(spark, BENCHMARK_SCHEMA, [(1, " ".join(item_words))])
    )
    assert get_physical_plan(clean_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(clean_df)
    assert_same_rows(clean_df, input_df.filter("doc_id > 1"))


def test_large_benchmark_join_matches_brute_force_and_preserves_columns(spark):
    rows, items = load_fixture_rows("documents", "doc_id", "text"), load_fixture_rows(
        "benchmark", "item_id", "text"
    )
    rows += [
        (None, f"{generate_text(1, 20_000)} {items[0][1]}"),
        *((10**6 + n, items[1][1]) for n in range(len(rows) // 2)),
    ]
    input_df = with_conflicting_columns(
        create_documents_df(spark, rows),
        "key",
        "start",
        "span",
        "fingerprint",
        "phrase",
    )
    marked_df = mark_contamination(
        input_df, table(spark, BENCHMARK_SCHEMA, items), max_index_bytes=4096
    )
    assert "Join" in get_physical_plan(marked_df) and marked_df.columns == [
        *input_df.columns,
        *RESULT_COLUMNS,
    ]
    assert_same_rows(
        marked_df.select("doc_id", *RESULT_COLUMNS),
        brute_force_contamination(rows, items, 10),
    )


def test_join_path_handles_empty_corpus_and_items_without_words(spark):
    no_words_df = table(spark, BENCHMARK_SCHEMA, [(1, "?!"), (None, None)])
    marked_df = mark_contamination(
        create_documents_df(spark, [(1, "a")]), no_words_df, max_index_bytes=0
    )
    assert_same_rows(marked_df, [(1, "a", 1, [], [])])
    assert mark_contamination(
        create_documents_df(spark, []),
        table(spark, BENCHMARK_SCHEMA, [(1, "a")]),
        max_index_bytes=0,
    ).isEmpty()


def test_empty_inputs(spark):
    assert (
        mark_contamination(
            create_documents_df(spark, []), table(spark, BENCHMARK_SCHEMA, [(1, "a")])
        ).collect()
        == []
    )
    assert_same_rows(
        mark_contamination(
            create_documents_df(spark, [(1, "a")]), table(spark, BENCHMARK_SCHEMA, [])
        ),
        [(1, "a", 1, [], [])],
    )
