"""End-to-end tests for the corpus pipeline. The email address in this file is synthetic."""

from pyspark.sql.types import StructType

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, table, write_parquet
from tickerchorus.llm import tokenization

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_TEXT = generate_text(999, 20)


def write_tables(data_dir, rows):
    write_parquet(
        data_dir / "documents.parquet", StructType.fromDDL(DOCUMENTS_SCHEMA), rows
    )
    write_parquet(
        data_dir / "benchmark.parquet",
        StructType.fromDDL("item_id long, text string"),
        [(1, BENCHMARK_TEXT)],
    )
    return str(data_dir)


def test_applies_all_stages_and_keeps_clean_documents(spark, tmp_path):
    clean_texts = {n: generate_text(n, 150 + n) for n in range(60)} | {
        60: generate_text(60, 5000)
    }
    rejected_texts = {
        100: "too short",
        101: " ### ".join(generate_text(101, 100).split()),
        102: clean_texts[1],
        103: f"{clean_texts[60]} more",
        104: f"{generate_text(104, 100)} {BENCHMARK_TEXT}",
    }
    pii_prefix = f"{generate_text(105, 150)} Write to "
    texts = clean_texts | rejected_texts | {105: f"{pii_prefix}ann@example.org"}
    result_df = corpus_pipeline.run(
        spark,
        write_tables(
            tmp_path,
            [(doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()],
        ),
    )
    expected = [
        (doc_id, text, "en", "web", len(text), True)
        for doc_id, text in (clean_texts | {105: f"{pii_prefix}[EMAIL]"}).items()
    ]
    assert_same_rows(result_df.drop("token_ids"), expected)
    assert_same_rows(tokenization.decode(result_df).drop("token_ids"), expected)


def test_stages_handle_edge_cases_and_preserve_schema(spark, tmp_path):
    rows = [(n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, generate_text(1, 99), "en", None, 0)
    ] * 2
    conflicting_names = (
        "kept",
        "key",
        "fingerprint",
        "row",
        "hit_words",
        "spans",
        "token_ids",
        "round_trip",
    )
    input_df = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, rows), *conflicting_names
    )
    data_dir = write_tables(tmp_path, [])
    stage_outputs = [
        stage(spark, input_df, data_dir) for _, stage in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == input_df.dtypes for df in stage_outputs[:-1])
    assert [len(df.collect()) for df in stage_outputs] == [2, 6, 10, 10, 10]


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [])).collect() == []
