"""Tests for the ingestion and streaming CLI commands, using the smallest shared dataset."""

from pathlib import Path

import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_data_folder,
    run,
    run_reference_sql,
)
from tickerchorus.cli import COMMANDS, main
from tickerchorus.jobs import upkeep
from tickerchorus.plans.catalog import QUERIES
from tickerchorus.sources import schemas
from tickerchorus.sources.dataset import LEXICON_TABLES, Dataset
from tickerchorus.sources.formats import read_parquet
from tickerchorus.streaming import buzz, extract, prices, signals

TEXT_INPUTS = {
    "comments": "comments",
    "listings": "listings",
    "excluded": "excluded_symbols",
}
# Command -> (input tables by CLI option, sentiment model, output reader, reference query name).
STREAMS = {
    "stream-extract": (
        {"lines": "archive_lines"},
        None,
        extract.read_comment_extract,
        "stream_comment_extract",
    ),
    "stream-closes": (
        {"downloads": "price_downloads"},
        None,
        prices.read_latest_closes,
        "stream_latest_closes",
    ),
    "stream-bursts": (
        TEXT_INPUTS,
        None,
        buzz.read_ticker_bursts,
        "stream_ticker_bursts",
    ),
    "stream-buzz": (
        TEXT_INPUTS,
        "valence",
        buzz.read_sliding_buzz,
        "stream_sliding_buzz",
    ),
    "stream-panel": (
        TEXT_INPUTS,
        "dictionary",
        signals.read_monthly_sentiment,
        "stream_monthly_sentiment",
    ),
}


@pytest.fixture
def data(spark):
    return Dataset(spark, get_data_folder("sf0.001"))


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert "--output" in capsys.readouterr().out


@pytest.mark.parametrize("command", STREAMS)
def test_stream_commands_match_reference_sql(spark, data, tmp_path, command):
    inputs, model, read_output, query_name = STREAMS[command]
    scoring_options = (
        {"model": model, "lexicon": data.path(LEXICON_TABLES[model])} if model else {}
    )
    run(
        command,
        **{option: data.path(table) for option, table in inputs.items()},
        **scoring_options,
        output=tmp_path,
    )
    assert_matches_sql(read_output(spark, str(tmp_path)), query_name, data.folder)


def test_merge_commands_share_output_directory(spark, data, tmp_path):
    output_dir, table_path = str(tmp_path), data.path
    symbol_options = {
        "listings": table_path("listings"),
        "excluded": table_path("excluded_symbols"),
    }
    run(
        "merge-prices",
        downloads=table_path("price_downloads"),
        stored=table_path("prices"),
        output=output_dir,
    )
    run(
        "merge-comments",
        lines=table_path("archive_lines"),
        stored=table_path("comments"),
        output=output_dir,
    )
    run(
        "refresh",
        **symbol_options,
        model="dictionary",
        lexicon=table_path("tone_dictionary"),
        output=output_dir,
    )
    prices_df = (
        upkeep.price_table(spark, output_dir).read().drop("fetched_at", "download_id")
    )
    assert_matches_sql(prices_df, "merge_price_downloads", data.folder)
    panel_df = upkeep.panel_table(spark, output_dir).read().drop("scored", "score_sum")
    assert_same_rows(
        panel_df,
        [
            row[:5]
            for row in run_reference_sql(
                "refresh_monthly_sentiment", data.folder
            ).fetchall()
        ],
    )


def test_commands_print_output_path(spark, data, tmp_path, capsys):
    run("ingest", lines=data.path("archive_lines"), output=tmp_path / "lines")
    run(
        "check-weights",
        weights=data.path("allocations"),
        prices=data.path("prices"),
        output=tmp_path / "checks",
    )
    lines_path, checks_path = capsys.readouterr().out.split()
    assert_matches_sql(
        read_parquet(spark, lines_path, schemas.INGESTED_LINES),
        "ingest_archive_lines",
        data.folder,
    )
    assert_matches_sql(
        spark.read.parquet(checks_path), "allocation_checks", data.folder
    )


def test_invalid_option_is_reported_without_traceback(data, tmp_path, capsys):
    assert (
        run("extract", archive=data.path("comments"), fraction=7, output=tmp_path) == 1
    )
    assert "between 0 and 1" in capsys.readouterr().err


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"| `{name}` |" not in query_docs] == []
