"""Streaming jobs match the batch result regardless of arrival order, batch boundaries and restarts."""

import json
import random
import uuid
from datetime import UTC, datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import ArrayType

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    run_reference_sql,
    write_parquet,
)
from tickerchorus.operators.comments import filter_usable_comments
from tickerchorus.plans.corpus import Corpus
from tickerchorus.sources import schemas
from tickerchorus.sources.dataset import TABLES
from tickerchorus.sources.inputs import stream_records
from tickerchorus.sources.keyed_table import KeyedTable, RangePartitionedTable
from tickerchorus.streaming import buzz, extract, prices, signals
from tickerchorus.streaming.running import start_annotated_job, await_queries

MENTIONS_SCHEMA = schemas.schema(
    comment_id=schemas.LONG,
    subreddit=schemas.STRING,
    year=schemas.INT,
    month=schemas.INT,
    created_at=schemas.TIMESTAMP,
    tickers=ArrayType(schemas.STRING),
    mood=schemas.DOUBLE,
)


def split_into_random_halves(tables, name):
    rows = pq.read_table(f"{tables}/{name}.parquet")
    shuffled_indices = random.Random(3).sample(range(len(rows)), len(rows))
    return [rows.take(shuffled_indices[offset::2]) for offset in range(2)]


@pytest.fixture
def deliver_with_a_crash(spark, tables, tmp_path, monkeypatch):
    """Stream a table in two random halves. The second batch fails after its upsert, forcing a replay."""

    def run_with_failure(table_name, start):
        input_dir = tmp_path / "inbox.parquet"
        folder = f"{tmp_path}/job"
        original_upsert = KeyedTable.upsert
        input_dir.mkdir()
        first_half, second_half = split_into_random_halves(tables, table_name)

        def process_available():
            await_queries(
                start(
                    stream_records(spark, str(input_dir), TABLES[table_name]),
                    folder=folder,
                )
            )

        def upsert_then_fail(*args, **kwargs):
            original_upsert(*args, **kwargs)
            raise OSError("lost before the batch was committed")

        pq.write_table(first_half, input_dir / "first.parquet")
        process_available()
        pq.write_table(second_half, input_dir / "second.parquet")
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="lost before"
        ):
            patch.setattr(KeyedTable, "upsert", upsert_then_fail)
            process_available()
        process_available()
        return folder

    return run_with_failure


@pytest.mark.parametrize(
    "statement, model, start, read",
    [
        (
            "stream_monthly_sentiment",
            "dictionary",
            partial(
                signals.start_monthly_sentiment, score="normalized_sentiment_score"
            ),
            signals.read_monthly_sentiment,
        ),
        (
            "stream_portfolio_weights",
            "dictionary",
            partial(
                signals.start_portfolio_weights, score="normalized_sentiment_score"
            ),
            signals.read_portfolio_weights,
        ),
        (
            "stream_sliding_buzz",
            "valence",
            partial(buzz.start_sliding_buzz, score="compound"),
            buzz.read_sliding_buzz,
        ),
        (
            "stream_ticker_bursts",
            None,
            buzz.start_ticker_bursts,
            buzz.read_ticker_bursts,
        ),
    ],
    ids=["panel", "weights", "buzz", "bursts"],
)
@pytest.mark.parametrize("long_lists", [False, True])
def test_comment_streams_recover_from_crash(
    spark,
    tables,
    deliver_with_a_crash,
    request,
    long_lists,
    statement,
    model,
    start,
    read,
):
    if long_lists:
        request.getfixturevalue("tiny_broadcast_limit")
    corpus = Corpus(spark, tables)
    annotate = corpus.scorer(model) if model else corpus.finder()

    def start_annotated(comments_df, folder):
        return start_annotated_job(
            filter_usable_comments(comments_df), annotate, start, folder
        )

    folder = deliver_with_a_crash("comments", start_annotated)
    assert Path(folder, "annotated").exists() == long_lists
    assert_matches_sql(read(spark, folder), statement, tables)


def test_latest_closes_stream_recovers_from_crash(spark, tables, deliver_with_a_crash):
    folder = deliver_with_a_crash("price_downloads", prices.start_latest_closes)
    assert_matches_sql(
        prices.read_latest_closes(spark, folder), "stream_latest_closes", tables
    )


def test_extract_deduplicates_across_restarts_and_replays(spark, tables, tmp_path):
    input_dir = tmp_path / "inbox.parquet"
    folder = tmp_path / "job"
    input_dir.mkdir()

    def process_available():
        await_queries(
            extract.start_comment_extract(
                stream_records(spark, str(input_dir), schemas.ARCHIVE_LINES),
                str(folder),
            )
        )

    halves = split_into_random_halves(tables, "archive_lines")
    for index, half in enumerate(halves):
        pq.write_table(half, input_dir / f"{index}.parquet")
        process_available()
    # Delete the last batch's commit record so Spark treats the batch as interrupted and replays it.
    for commit_file in [
        *folder.glob("checkpoint/*/commits/1"),
        *folder.glob("checkpoint/*/commits/.1.crc"),
    ]:
        commit_file.unlink()
    process_available()
    assert_matches_sql(
        extract.read_comment_extract(spark, str(folder)),
        "stream_comment_extract",
        tables,
    )
    parsed_count = len(run_reference_sql("ingest_archive_lines", tables).fetchall())
    assert (
        extract.read_malformed_lines(spark, str(folder)).count()
        == sum(map(len, halves)) - parsed_count
    )


@pytest.mark.parametrize("begun_with_seen_table", [False, True])
def test_extract_stores_digests_as_plain_parquet(
    spark, tmp_path, monkeypatch, begun_with_seen_table
):
    input_dir = tmp_path / "inbox.parquet"
    folder = f"{tmp_path}/job"
    # The comment is synthetic test data.
    line = json.dumps(
        {
            "body": "a made-up comment",
            "subreddit": "s",
            "year": 2024,
            "month": 1,
            "score": 1,
        }
    )

    def ingest_months(*months):
        rows = [
            (month, month, datetime(2024, month, 1, tzinfo=UTC), line)
            for month in months
        ]
        write_parquet(
            input_dir / f"{uuid.uuid4()}.parquet", schemas.ARCHIVE_LINES, rows
        )
        await_queries(
            extract.start_comment_extract(
                stream_records(spark, str(input_dir), schemas.ARCHIVE_LINES), folder
            )
        )

    def upsert_into_seen_table(df, folder, batch_id):
        schema = df.select("second", "delivery").schema
        RangePartitionedTable(
            spark, f"{folder}/seen", schema, schema.names, by="second", width=10**6
        ).upsert(df, batch_id)

    with monkeypatch.context() as patch:
        if begun_with_seen_table:
            patch.setattr(extract, "_append_digests", upsert_into_seen_table)
        ingest_months(1, 3)
    ingest_months(3, 5)
    assert_same_rows(
        extract.read_comment_extract(spark, folder).select("comment_id"),
        [(1,), (3,), (5,)],
    )
    digests = spark.read.parquet(f"{folder}/digests").collect()
    assert len(digests) == len({row.period for row in digests}) == 3


def make_stream_feeder(spark, tmp_path, start):
    def feed(*rows):
        write_parquet(
            tmp_path / "inbox.parquet" / f"{uuid.uuid4()}.parquet",
            MENTIONS_SCHEMA,
            rows,
        )
        await_queries(
            start(
                stream_records(spark, f"{tmp_path}/inbox.parquet", MENTIONS_SCHEMA),
                folder=str(tmp_path),
            )
        )

    return feed


def test_late_mention_merges_two_bursts(spark, tmp_path):
    def event_time(seconds):
        return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)

    def make_mentions(*offsets):
        return [
            (offset, "s", 2024, 1, event_time(offset), ["A"], 0.0) for offset in offsets
        ]

    def read_bursts():
        return buzz.read_ticker_bursts(spark, str(tmp_path)).select(
            "first_at", "last_at", "mentions"
        )

    feed = make_stream_feeder(spark, tmp_path, buzz.start_ticker_bursts)
    feed(*make_mentions(0, 3600, 10800, 10801, 14402))
    assert_same_rows(
        read_bursts(),
        [
            (event_time(0), event_time(3600), 2),
            (event_time(10800), event_time(10801), 2),
        ],
    )
    feed(*make_mentions(7200, 14402))
    assert_same_rows(read_bursts(), [(event_time(0), event_time(10801), 5)])
    feed(*make_mentions(18002))
    feed(*make_mentions(18002))
    assert_same_rows(
        read_bursts(),
        [
            (event_time(0), event_time(10801), 5),
            (event_time(14402), event_time(18002), 2),
        ],
    )


def test_later_month_can_retract_earlier_pick(spark, tmp_path):
    def read_weights():
        return signals.read_portfolio_weights(spark, str(tmp_path)).select(
            "subreddit", "month", "ticker", "weight_pct"
        )

    feed = make_stream_feeder(
        spark,
        tmp_path,
        partial(signals.start_portfolio_weights, score="mood", min_mentions=1),
    )
    feed(
        (1, "s", 2024, 1, None, ["A", "B"], 1.0),
        (2, "quiet", 2024, 1, None, ["A"], 1.0),
    )
    assert_same_rows(
        read_weights(),
        [("s", 1, "A", 50.0), ("s", 1, "B", 50.0), ("quiet", 1, "A", 100.0)],
    )
    feed((3, "s", 2024, 2, None, ["A"], -1.0))
    assert_same_rows(read_weights(), [("s", 1, "B", 100.0), ("quiet", 1, "A", 100.0)])
