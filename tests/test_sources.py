"""Tests for readers, writers, versioned outputs and keyed tables."""

import gzip
import math
import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_physical_plan, table, write_text
from tickerchorus import defaults, runtime
from tickerchorus.sources import inputs, schemas
from tickerchorus.sources.formats import (
    CsvFiles,
    InputError,
    read_json_lines,
    write_csv,
    write_json_lines,
)
from tickerchorus.sources.keyed_table import KeyedTable, RangePartitionedTable
from tickerchorus.sources.model_files import (
    publish_model,
    write_model_outputs,
    read_model_outputs,
)
from tickerchorus.sources.versions import (
    resolve_current_path,
    list_committed_versions,
    publish,
    publish_parquet,
)

# Synthetic strings that CSV and JSON writers often fail to preserve.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " padded\t",
    'a,"b"',
    '"',
    "back\\slash\\",
    "null",
    "#x",
    "\0",
]
EDGE_CASE_STRINGS += ["two\nlines", "cr\r\nlf\r", "🚀\u2028"]
KEY_VALUE_SCHEMA = schemas.schema(key=schemas.STRING, value=schemas.DOUBLE)
WEIGHT_HEADER = "subreddit,year,month,ticker,weight\n"


def test_text_and_numbers_round_trip_through_csv_and_json(spark, tmp_path):
    numbers = [0.1 + 0.2, 5e-324, -1e300, math.nan, math.inf, -math.inf, None]
    rows = [(text, 1.0) for text in EDGE_CASE_STRINGS] + [
        (f"number {index}", number) for index, number in enumerate(numbers)
    ]
    write_csv(table(spark, KEY_VALUE_SCHEMA, rows), f"{tmp_path}/csv")
    write_json_lines(table(spark, KEY_VALUE_SCHEMA, rows), f"{tmp_path}/json")
    assert_same_rows(read_json_lines(spark, f"{tmp_path}/json", KEY_VALUE_SCHEMA), rows)
    assert_same_rows(CsvFiles(spark, [f"{tmp_path}/csv"]).read(KEY_VALUE_SCHEMA), rows)


def test_listing_key_is_resolved_by_header_or_defaults_to_first_column(spark, tmp_path):
    file_contents = {
        "upper.csv": 'Name,Symbol\r\n"Acme, Inc.",AAA\r\n',
        "both.csv": "Symbol,symbol\nwrong,NA\n",
        "first one.csv": "\ufeffACT.Code,Name\nCCC,Acme\n",
    }
    (tmp_path / "packed.gz").write_bytes(gzip.compress(b",Symbol\n0,DDD\n"))
    paths = [write_text(tmp_path / name, text) for name, text in file_contents.items()]
    listings_df = inputs.read_listings(spark, [*paths, f"{tmp_path}/packed.gz"])
    assert_same_rows(
        listings_df,
        [("AAA", "upper"), ("NA", "both"), ("CCC", "first one"), ("DDD", "packed")],
    )


def test_dictionary_lexicon_allows_extra_and_reordered_columns(spark, tmp_path):
    path = write_text(
        tmp_path / "words.csv",
        "Word,Seq,Negative,Positive\nGAIN,1,0,2009\nNULL,2,2011,\n",
    )
    assert_same_rows(
        inputs.read_lexicon(spark, "dictionary", path),
        [("GAIN", 2009, 0), ("NULL", None, 2011)],
    )
    with pytest.raises(InputError, match="valence, boost"):
        inputs.read_lexicon(spark, "valence", path)


def test_default_exclusion_list_applies_without_a_file(spark):
    assert {
        row.ticker for row in inputs.read_excluded_symbols(spark, None).collect()
    } == set(defaults.EXCLUDED_SYMBOLS)
    assert len(set(defaults.EXCLUDED_SYMBOLS)) == 80


def test_read_prices_supports_long_and_wide_formats(spark, tmp_path):
    expected = [(date(2024, 1, 2), "AAA", 1.5), (date(2024, 1, 2), "BRK.B", None)]
    long_path = write_text(
        tmp_path / "long.csv",
        "Ticker,Date,Close\nAAA,2024-01-02,1.5\nBRK.B,2024-01-02,nan\n",
    )
    wide_path = write_text(
        tmp_path / "wide.csv", "Date,AAA,BRK.B\n2024-01-02,1.5,N/A\n"
    )
    assert_same_rows(inputs.read_prices(spark, long_path), expected)
    assert_same_rows(inputs.read_prices(spark, wide_path, wide=True), expected)
    with pytest.raises(InputError, match="ticker, close"):
        inputs.read_prices(spark, wide_path)
    with pytest.raises(InputError, match="one column per ticker"):
        inputs.read_prices(spark, long_path, wide=True)


def test_read_prices_splits_large_files_and_rejects_malformed_dates(spark, tmp_path):
    csv_text = (
        "date,ticker,close\n"
        + "2024-01-02 00:00:00-05:00,AAA,1.5\n" * 300_000
        + ",AAA,1\n"
    )
    prices_df = inputs.read_prices(spark, write_text(tmp_path / "large.csv", csv_text))
    assert prices_df.rdd.getNumPartitions() > 1
    assert_same_rows(
        prices_df.distinct(), [(date(2024, 1, 2), "AAA", 1.5), (None, "AAA", 1.0)]
    )
    with pytest.raises(PySparkException, match="02/01/2024"):
        inputs.read_prices(
            spark,
            write_text(tmp_path / "odd.csv", "date,ticker,close\n02/01/2024,A,1\n"),
        ).collect()


def test_lexicon_and_exclusion_key_columns_are_resolved_by_name(spark, tmp_path):
    path = write_text(
        tmp_path / "a.csv",
        "id,Word,polarity,intensity,negator,ticker\n1,good,0.5,,false,IT\n",
    )
    assert_same_rows(
        inputs.read_lexicon(spark, "polarity", path), [("good", 0.5, None, False)]
    )
    assert_same_rows(inputs.read_excluded_symbols(spark, path), [("IT",)])
    with pytest.raises(InputError, match="word"):
        inputs.read_lexicon(
            spark,
            "valence",
            write_text(tmp_path / "b.csv", "term,valence,boost,negator,contrast\n"),
        )


def test_require_fields_finds_top_level_fields_on_any_line(spark, tmp_path):
    path = write_text(
        tmp_path / "late.json",
        '{"body":"x"}\n' * 5000 + '{"outside":1}\n{"nested":{"other":1}}\n',
    )
    inputs.require_fields(spark, path, ["body", "outside"])
    with pytest.raises(InputError, match=r"other, value\."):
        inputs.require_fields(spark, path, ["other", "outside", "value"])


def test_model_name_is_derived_from_file_stem(spark, tmp_path):
    names = ["plain", "v1.2 100%+", "part-00001"]
    for name in names:
        write_text(tmp_path / f"{name}.csv", WEIGHT_HEADER + "s,2024,1,AAA,1\n")
    write_text(tmp_path / "notes.txt", "not a weight file")
    weights_df = read_model_outputs(spark, str(tmp_path), schemas.TARGET_WEIGHTS)
    assert_same_rows(weights_df, [(name, "s", 2024, 1, "AAA", 1.0) for name in names])


def test_column_order_can_differ_between_files(spark, tmp_path):
    write_text(tmp_path / "a.csv", WEIGHT_HEADER + "s,2024,1,AAA,0.5\n")
    write_text(
        tmp_path / "b.csv",
        "weight_pct,weight,ticker,month,year,subreddit\n25,0.25,BBB,2,2023,t\n",
    )
    weights_df = read_model_outputs(spark, str(tmp_path), schemas.TARGET_WEIGHTS)
    assert_same_rows(
        weights_df, [("a", "s", 2024, 1, "AAA", 0.5), ("b", "t", 2023, 2, "BBB", 0.25)]
    )
    write_text(tmp_path / "c.csv", "ticker,share\nCCC,1\n")
    with pytest.raises(InputError, match="c.csv lacks the column"):
        read_model_outputs(spark, str(tmp_path), schemas.TARGET_WEIGHTS).collect()


def test_column_count_and_header_case_can_differ_between_files(spark, tmp_path):
    extra_columns = "".join(f"extra{n}," for n in range(35))
    write_text(
        tmp_path / "wide.csv",
        f"\ufeff{extra_columns}{WEIGHT_HEADER.title()}{extra_columns}s,2024,1,AAA,0.5\n",
    )
    wide_row = ("wide", "s", 2024, 1, "AAA", 0.5)
    assert_same_rows(
        read_model_outputs(spark, str(tmp_path), schemas.TARGET_WEIGHTS), [wide_row]
    )
    write_text(tmp_path / "narrow.csv", WEIGHT_HEADER + '"two\nlines",2024,1,BBB,1\n')
    narrow_row = ("narrow", "two\nlines", 2024, 1, "BBB", 1.0)
    assert_same_rows(
        read_model_outputs(spark, str(tmp_path), schemas.TARGET_WEIGHTS),
        [wide_row, narrow_row],
    )


def test_model_discovery_is_top_level_only_and_rejects_hidden_files(spark, tmp_path):
    folder = tmp_path / "my weights 100% é"
    part_file = "part-00000-0123abcd-c000.csv"
    for name in (
        "m.csv",
        f"parts.csv/{part_file}",
        f"model=named/{part_file}",
        "old/m.csv",
        f"model=named/old/{part_file}",
    ):
        write_text(folder / name, WEIGHT_HEADER + "s,2024,1,AAA,1\n")
    write_text(folder / "a backup/other.csv", "not,weights\n")
    weights_df = read_model_outputs(spark, str(folder), schemas.TARGET_WEIGHTS)
    assert_same_rows(weights_df.select("model"), [("m",), ("parts",), ("named",)])
    for path in (write_text(folder / "_draft.csv", WEIGHT_HEADER), str(folder)):
        with pytest.raises(InputError, match="_draft.csv"):
            read_model_outputs(spark, path, schemas.TARGET_WEIGHTS)


def test_large_weight_file_is_split_unless_it_has_multiline_values(spark, tmp_path):
    write_text(
        tmp_path / "large.csv",
        WEIGHT_HEADER + "a rather long name of a community,2024,1,AAA,1\n" * 200_000,
    )
    assert (
        read_model_outputs(
            spark, str(tmp_path), schemas.TARGET_WEIGHTS
        ).rdd.getNumPartitions()
        > 1
    )
    multiline_path = write_text(
        tmp_path / "odd.csv", WEIGHT_HEADER + '"two\nlines",2024,1,AAA,unreadable\n'
    )
    assert_same_rows(
        read_model_outputs(spark, multiline_path, schemas.TARGET_WEIGHTS, strict=False),
        [("odd", "two\nlines", 2024, 1, "AAA", None)],
    )
    large_df = read_model_outputs(
        spark, str(tmp_path), schemas.TARGET_WEIGHTS, strict=False
    ).filter("model = 'large'")
    assert large_df.select(F.spark_partition_id()).distinct().count() > 1


def test_arbitrary_model_names_round_trip(spark, tmp_path):
    rows = [
        (model, "k", 1.0) for model in ("007", "a/b=c", "50% +", "x.csv", "[*]", "")
    ]
    models_df = table(spark, "model string, key string, value double", rows)
    write_model_outputs(models_df, f"{tmp_path}/together", KEY_VALUE_SCHEMA)
    for model, *_ in rows:
        publish_model(models_df, f"{tmp_path}/apart", model, KEY_VALUE_SCHEMA)
    assert_same_rows(
        read_model_outputs(spark, f"{tmp_path}/together", KEY_VALUE_SCHEMA), rows
    )
    assert_same_rows(
        read_model_outputs(spark, f"{tmp_path}/apart", KEY_VALUE_SCHEMA), rows
    )
    write_model_outputs(models_df.limit(0), f"{tmp_path}/together", KEY_VALUE_SCHEMA)
    assert read_model_outputs(spark, f"{tmp_path}/together", KEY_VALUE_SCHEMA).isEmpty()


def test_user_supplied_file_is_read_with_published_outputs(spark, tmp_path):
    for value in (1.0, 2.0):
        published_df = table(
            spark, "model string, key string, value double", [("generated", "k", value)]
        )
        write_model_outputs(published_df, str(tmp_path), KEY_VALUE_SCHEMA)
    write_text(tmp_path / "mine.csv", "value,key\n3,k\n")
    assert_same_rows(
        read_model_outputs(spark, str(tmp_path), KEY_VALUE_SCHEMA),
        [("generated", "k", 2.0), ("mine", "k", 3.0)],
    )


def test_failed_write_preserves_current_version(spark, tmp_path):
    def write_then_fail(path):
        spark.range(5).write.parquet(path)
        raise OSError("stopped")

    folder = str(tmp_path)
    unrelated_file = write_text(tmp_path / "mine.txt", "keep me")
    with pytest.raises(OSError):
        publish(spark, folder, write_then_fail)
    with pytest.raises(FileNotFoundError):
        resolve_current_path(spark, folder)
    first_path = publish_parquet(spark.range(1), folder)
    with pytest.raises(OSError):
        publish(spark, folder, write_then_fail)
    assert resolve_current_path(spark, folder) == first_path
    second_path = publish_parquet(spark.range(2), folder)
    assert resolve_current_path(spark, folder) == second_path != first_path
    assert Path(unrelated_file).exists()


def test_keyed_table_matches_dict_semantics_across_compactions(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_after=3
    )
    assert keyed_table.version() is None and keyed_table.read().isEmpty()
    batches = [
        {"a": 1.0, "b": 2.0, "x": None},
        {"a": 3.0},
        {"a": None, "c": 4.0},
        {"a": 5.0},
        {},
        {"b": None},
    ]
    history = [{}]
    for batch in batches:
        keyed_table.upsert(
            table(spark, KEY_VALUE_SCHEMA, batch.items()).withColumn(
                "gone", F.isnull("value")
            ),
            deleted="gone",
        )
        history.append(
            {
                key: value
                for key, value in (history[-1] | batch).items()
                if value is not None
            }
        )
    for version, expected in enumerate(history[1:]):
        assert_same_rows(keyed_table.read(version), expected.items())
    assert [
        v.number
        for v in list_committed_versions(spark, str(tmp_path))
        if v.label == "snapshot"
    ] == [0, 3]
    assert {row.key for row in keyed_table.changes(after=2, until=5).collect()} == {
        "a",
        "b",
    }


def test_range_partitioned_table_reads_and_compacts_only_affected_partitions(
    spark, tmp_path
):
    schema = schemas.schema(key=schemas.LONG, value=schemas.INT)
    range_table = RangePartitionedTable(
        spark, str(tmp_path), schema, ["key"], by="key", width=10, compact_after=2
    )
    expected = {}
    for batch in (
        {-5: 0, 1: 0, 11: 0, 21: 0},
        {1: 1},
        {1: 2, 35: 2},
        {11: 3, 2**62: 3},
    ):
        range_table.upsert(table(spark, schema, batch.items()))
        expected |= batch
        assert_same_rows(range_table.read(), expected.items())
    assert {path.name for path in tmp_path.glob("v00000002-snapshot-*/range=*")} == {
        "range=0",
        "range=3",
    }
    assert_same_rows(range_table.read_near(table(spark, schema, [(19, 0)])), [(11, 3)])
    assert_same_rows(
        range_table.read_near(table(spark, schema, [(19, 0)]), as_of=2), [(11, 0)]
    )


def test_read_near_prunes_unrelated_partitions_and_superseded_snapshots(
    spark, tmp_path
):
    schema = schemas.schema(key=schemas.LONG, value=schemas.INT)
    range_table = RangePartitionedTable(
        spark,
        f"{tmp_path}/two words",
        schema,
        ["key"],
        by="key",
        width=10,
        compact_after=1,
    )
    range_table.create(table(spark, schema, [(1, 0), (11, 0), (21, 0)]))
    for _ in range(2):
        range_table.upsert(table(spark, schema, [(11, 1)]), version=1)
    pruned_df = range_table.read_near(table(spark, schema, [(9, 0), (19, 0)]))
    assert re.search(r"PartitionFilters: \[[^\]]*range#", get_physical_plan(pruned_df))
    pruned_files = list(tmp_path.glob("*/v00000000-snapshot-*/range=[12]/*.parquet"))
    assert len(pruned_files) == 2
    for file in pruned_files:
        # Deliberately corrupt both files so the test fails if Spark reads either one.
        file.write_bytes(b"deliberately corrupted")
    assert_same_rows(pruned_df, [(1, 0), (11, 1)])
    assert range_table.read_near(table(spark, schema, [])).isEmpty()


def test_table_without_history_removes_only_its_own_superseded_versions(
    spark, tmp_path
):
    KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"]).create(
        table(spark, KEY_VALUE_SCHEMA, [("earlier run", 0.0)])
    )
    keyed_table = KeyedTable(
        spark,
        str(tmp_path),
        KEY_VALUE_SCHEMA,
        ["key"],
        compact_after=1,
        keep_history=False,
    )
    for value in (1.0, 2.0, 3.0):
        keyed_table.upsert(table(spark, KEY_VALUE_SCHEMA, [("this run", value)]))
    assert {
        version.number for version in list_committed_versions(spark, str(tmp_path))
    } == {0, 2, 3}
    assert_same_rows(keyed_table.read(), [("earlier run", 0.0), ("this run", 3.0)])


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    keyed_table.create(table(spark, KEY_VALUE_SCHEMA, [("0", 1.0)]))
    failing_df = spark.range(8).selectExpr(
        "string(id) as key", "if(id = 7, raise_error('stopped'), 2d) as value"
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        keyed_table.upsert(failing_df)
    assert_same_rows(keyed_table.read(), [("0", 1.0)])


def test_rewrite_stores_only_changed_rows(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    keyed_table.create(
        table(
            spark,
            KEY_VALUE_SCHEMA,
            [("same", None), ("changed", 1.0), ("dropped", 1.0), ("outside", 1.0)],
        )
    )
    new_rows = [("same", None), ("changed", None), ("added", 2.0)]
    keyed_table.rewrite(
        keyed_table.read().filter("key <> 'outside'"),
        table(spark, KEY_VALUE_SCHEMA, new_rows),
    )
    assert_same_rows(keyed_table.read(), [*new_rows, ("outside", 1.0)])
    assert_same_rows(
        keyed_table.changes(0, 1).select("key"),
        [("changed",), ("dropped",), ("added",)],
    )


def test_materialized_rows_are_checkpointed_and_readable_after_source_deletion(
    spark, tmp_path
):
    def list_checkpoint_files():
        return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/rdd-*/part-*"))

    source_path = Path(write_text(tmp_path / "input.txt", "only line"))
    files_before = list_checkpoint_files()
    materialized_df = runtime.materialize(spark.read.text(str(source_path)))
    source_path.unlink()
    assert list_checkpoint_files() - files_before
    assert_same_rows(materialized_df, [("only line",)])


def test_work_folder_is_under_configured_checkpoint_dir(spark):
    assert runtime.new_work_folder(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    unconfigured_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(unconfigured_spark)
