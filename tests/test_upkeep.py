"""Test ingest and merge jobs with reruns, out-of-order batches and interruptions. All data is synthetic."""

import json
from datetime import UTC, date, datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    measure_shuffle_bytes,
    run,
    table,
    write_parquet,
)
from tickerchorus.jobs import upkeep
from tickerchorus.jobs.curves import curve_table
from tickerchorus.operators.key_filter import (
    split_by_keys,
    deduplicate_rows,
    bloom_anti_join,
)
from tickerchorus.sources import schemas
from tickerchorus.sources.formats import read_parquet
from tickerchorus.sources.versions import resolve_current_path


def timestamp_at(hour):
    return datetime(2024, 5, 1, hour, tzinfo=UTC)


def make_record(body, month=1, score=1):
    return {
        "body": body.ljust(11),
        "subreddit": "s",
        "year": 2024,
        "month": month,
        "score": score,
    }


def make_archive_line(line_id, comment_id, hour, *args, **kwargs):
    return (
        line_id,
        comment_id,
        timestamp_at(hour),
        json.dumps(make_record(*args, **kwargs)),
    )


def write_stored_comments(tmp_path, *bodies):
    rows = [
        {"comment_id": index, "retrieved_at": timestamp_at(5), **make_record(body)}
        for index, body in enumerate(bodies)
    ]
    return write_parquet(tmp_path / "stored.parquet", schemas.COMMENTS, rows * 2)


def write_archive_batch(tmp_path, name, *lines):
    return write_parquet(tmp_path / f"{name}.parquet", schemas.ARCHIVE_LINES, lines)


def test_ingest_partitions_by_month_quarantines_and_is_idempotent(spark, tmp_path):
    batch_path = write_archive_batch(
        tmp_path,
        "lines",
        make_archive_line(1, 1, 1, "a", 2),
        make_archive_line(2, 1, 1, "b", None),
        (3, 1, timestamp_at(1), '{"cut'),
    )
    for _ in range(2):
        upkeep.ingest_lines(spark, batch_path, f"{tmp_path}/out")
    parsed_df = read_parquet(spark, f"{tmp_path}/out/comments", schemas.INGESTED_LINES)
    malformed_df = read_parquet(
        spark, f"{tmp_path}/out/quarantine", schemas.MALFORMED_LINES
    )
    assert_same_rows(parsed_df.select("line_id", "month"), [(1, 2), (2, None)])
    assert_same_rows(
        malformed_df.select("line_id", "line", "reason"), [(3, '{"cut', "malformed")]
    )
    assert list(tmp_path.glob("out/comments/*/year=2024/month=2/*.parquet"))


def test_comment_merge_is_order_independent_and_idempotent(spark, tmp_path):
    stored_path = write_stored_comments(tmp_path, "tie", "old")
    blank_line = (4, 0, timestamp_at(9), "")
    first_batch = write_archive_batch(
        tmp_path,
        "a",
        make_archive_line(1, 0, 5, "loses"),
        make_archive_line(2, 1, 6, "loses"),
        make_archive_line(3, 2, 1, "loses"),
        blank_line,
    )
    second_batch = write_archive_batch(
        tmp_path,
        "b",
        make_archive_line(5, 1, 6, "edit"),
        make_archive_line(6, 2, 2, "new"),
        make_archive_line(7, 0, 4, "loses"),
    )
    for name, batch_paths in (
        ("forward", [first_batch, second_batch, first_batch]),
        ("backward", [second_batch, first_batch]),
    ):
        for batch_path in batch_paths:
            merged_table = upkeep.merge_comments(
                spark, batch_path, f"{tmp_path}/{name}", stored_path
            )
        assert_same_rows(
            merged_table.read().select("comment_id", F.trim("body"), "action"),
            [(0, "tie", "kept"), (1, "edit", "updated"), (2, "new", "inserted")],
        )
        assert_same_rows(
            upkeep.line_quarantine_table(spark, f"{tmp_path}/{name}")
            .read()
            .select("line_id"),
            [(4,)],
        )


@pytest.fixture
def no_automatic_broadcasts(spark):
    """Disable automatic broadcasts so joins are planned as if both sides were large."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_large_merge_does_not_shuffle_unchanged_comments(
    spark, tmp_path, no_automatic_broadcasts
):
    bodies = [Random(n).randbytes(2000).hex() for n in range(5000)]
    total_bytes = sum(map(len, bodies))
    folder = f"{tmp_path}/out"
    rows = [
        {"comment_id": n, "retrieved_at": timestamp_at(5), **make_record(body)}
        for n, body in enumerate(bodies)
    ]
    stored_path = write_parquet(
        tmp_path / "stored.parquet", schemas.COMMENTS, rows + rows[:50]
    )
    batch_path = write_archive_batch(
        tmp_path,
        "edits",
        *(make_archive_line(n, n, 6, bodies[n][::-1]) for n in range(0, 5000, 20)),
    )
    assert (
        total_bytes / 2
        < measure_shuffle_bytes(
            spark, lambda: upkeep.start_comment_table(spark, folder, stored_path)
        )
        < 1.5 * total_bytes
    )
    assert (
        measure_shuffle_bytes(
            spark, lambda: upkeep.merge_comments(spark, batch_path, folder)
        )
        < total_bytes / 2
    )
    merged_df = (
        upkeep.comment_table(spark, folder)
        .read()
        .select("comment_id", "body", "action")
    )
    expected = [
        (n, body, "kept") if n % 20 else (n, body[::-1], "updated")
        for n, body in enumerate(bodies)
    ]
    assert (
        measure_shuffle_bytes(spark, lambda: assert_same_rows(merged_df, expected))
        < total_bytes / 2
    )


def test_bloom_filter_loses_no_rows_when_saturated_or_given_null_and_duplicate_keys(
    spark,
):
    pairs = [(n, "a") for n in range(-200, 200)] + [
        (1, "a"),
        (2, "b"),
        (None, "a"),
        (None, "a"),
        (None, None),
    ]
    df = table(spark, "key long, value string", pairs)
    keys_df = df.filter("pmod(key, 10) = 1 or key is null")
    assert_same_rows(deduplicate_rows(df, ["key"]), set(pairs))
    assert_same_rows(
        bloom_anti_join(df, keys_df, ["key"]),
        [(n, v) for n, v in pairs if n is None or n % 10 != 1],
    )
    candidates_df, unmatched_df = split_by_keys(df, keys_df, ["key"], words=1)
    assert_same_rows(candidates_df.union(unmatched_df), pairs)
    assert (
        candidates_df.count() > keys_df.count()
        and unmatched_df.intersect(keys_df).isEmpty()
    )


def test_price_merge_is_order_independent_and_idempotent(spark, tmp_path):
    day = date(2024, 1, 2)

    def write_download(download_id, *quotes):
        rows = [
            (
                download_id,
                timestamp_at(1),
                day,
                [{"ticker": ticker, "close": close} for ticker, close in quotes],
            )
        ]
        return write_parquet(
            tmp_path / f"{download_id}.parquet", schemas.PRICE_DOWNLOADS, rows
        )

    stored_path = write_parquet(
        tmp_path / "stored.parquet",
        schemas.PRICES,
        [(day, "A", 1), (day, "B", 2), (day, "C", 0)],
    )
    older_path = write_download(1, ("a", 9), ("B", 9), ("C", 3), (None, 1))
    newer_path = write_download(2, ("A", 4), ("B", 2), ("C", 0))
    for downloads_path in (newer_path, older_path, newer_path):
        merged_table = upkeep.merge_prices(
            spark, downloads_path, str(tmp_path), stored_path
        )
    assert_same_rows(
        merged_table.read().select("ticker", "close", "previous_close", "action"),
        [
            ("A", 4.0, 1.0, "restated"),
            ("B", 2.0, 2.0, "kept"),
            ("C", 3.0, None, "inserted"),
        ],
    )
    quarantined_df = upkeep.quote_quarantine_table(spark, str(tmp_path)).read()
    assert_same_rows(
        quarantined_df.select("reason"), [("no ticker",), ("unusable close",)]
    )


def test_refresh_scores_only_changed_comments_across_multiple_merges(spark, tmp_path):
    def use_body_as_ticker(df):
        return df.withColumn("tickers", F.array(F.trim("body")))

    def annotate_or_fail_on_unchanged(df):
        checked_score = F.when(
            F.col("body").startswith("SAME"), F.raise_error("scored again")
        ).otherwise(F.col("score"))
        return use_body_as_ticker(df).withColumn("score", checked_score)

    folder = str(tmp_path)
    comments = upkeep.start_comment_table(
        spark, folder, write_stored_comments(tmp_path, "SAME", "MOVED", "GONE", "VOTED")
    )
    panel = upkeep.panel_table(spark, folder)
    upkeep.refresh_panel(comments, panel, use_body_as_ticker, "score")
    tombstone = (
        2,
        2,
        timestamp_at(6),
        json.dumps({**make_record(""), "body": "[deleted]"}),
    )
    first_batch = write_archive_batch(
        tmp_path,
        "a",
        make_archive_line(1, 1, 6, "MOVED", 2),
        tombstone,
        make_archive_line(3, 3, 6, "VOTED", score=5),
    )
    second_batch = write_archive_batch(
        tmp_path,
        "b",
        make_archive_line(4, 3, 7, "VOTED", score=7),
        make_archive_line(5, 9, 1, "VOTED"),
    )
    for batch_paths in ([first_batch, second_batch], [first_batch]):
        for batch_path in batch_paths:
            upkeep.merge_comments(spark, batch_path, folder)
        upkeep.refresh_panel(comments, panel, annotate_or_fail_on_unchanged, "score")
        assert_same_rows(
            panel.read().select(
                "month", "ticker", "mentions", F.col("score_sum").cast("int")
            ),
            [(1, "SAME", 1, 1), (2, "MOVED", 1, 1), (1, "VOTED", 2, 8)],
        )


def test_invalid_weights_are_quarantined_with_reason(spark, tmp_path):
    rows = [
        ("m", None, 2024, 1, "A", 1),
        ("m", "s", 2024, 13, "A", 1),
        ("m", "s", 2024, 1, "A", None),
    ]
    rows.append(("m", "s", 2024, 1, "A", 1))
    weights_path = write_parquet(
        tmp_path / "weights.parquet", schemas.ALLOCATIONS, rows
    )
    prices_path = write_parquet(tmp_path / "prices.parquet", schemas.PRICES, [])
    assert_same_rows(
        upkeep.validate_allocations(spark, weights_path, prices_path, str(tmp_path)),
        [("m", 4, 3, 0, 0, 1, 1, 0)],
    )
    assert_same_rows(
        spark.read.parquet(
            resolve_current_path(spark, f"{tmp_path}/quarantine")
        ).select("reason"),
        [("no community",), ("invalid month",), ("weight is not a finite number",)],
    )


def test_small_merge_and_refresh_read_only_affected_data(spark, tmp_path):
    def annotate(df):
        return df.withColumn("tickers", F.array(F.trim("body")))

    def corrupt_partitions(pattern):
        files = list(tmp_path.glob(f"comments/*-snapshot-*/{pattern}/*.parquet"))
        assert files
        for file in files:
            file.write_bytes(b"deliberately corrupted")

    rows = [
        {
            "comment_id": n * upkeep.IDS_PER_RANGE,
            "retrieved_at": timestamp_at(5),
            **make_record("OLD"),
        }
        for n in range(3)
    ]
    stored_path = write_parquet(tmp_path / "stored.parquet", schemas.COMMENTS, rows)
    comments = upkeep.start_comment_table(spark, str(tmp_path), stored_path)
    panel = upkeep.panel_table(spark, str(tmp_path))
    upkeep.refresh_panel(comments, panel, annotate, "score")
    corrupt_partitions("range=[12]")
    upkeep.merge_comments(
        spark,
        write_archive_batch(tmp_path, "edit", make_archive_line(1, 0, 6, "NEW")),
        str(tmp_path),
    )
    corrupt_partitions("range=0")
    upkeep.refresh_panel(comments, panel, annotate, "score")
    assert_same_rows(
        panel.read().select("ticker", "mentions"), [("OLD", 2), ("NEW", 1)]
    )


def test_ingest_writes_one_file_per_small_partition(spark, tmp_path):
    batch_path = write_archive_batch(
        tmp_path,
        "lines",
        *(make_archive_line(n, n, 1, "a", 1 + n % 2) for n in range(99)),
    )
    upkeep.ingest_lines(spark, batch_path, str(tmp_path))
    assert len(list(tmp_path.glob("comments/*/year=2024/month=*/*.parquet"))) == 2


def test_curves_are_recomputed_only_from_first_affected_month(spark, tmp_path):
    days = [date(2024, month, day) for month in (2, 3, 4) for day in (1, 20)]
    stored_path = write_parquet(
        tmp_path / "stored.parquet",
        schemas.PRICES,
        [(day, t, 10) for day in days for t in "AB"],
    )
    allocations = [
        (model, "s", 2024, month, ticker, 1)
        for model, ticker in ("aA", "bB")
        for month in (1, 2, 3)
    ]
    files = {
        "weights": write_parquet(
            tmp_path / "weights.parquet", schemas.ALLOCATIONS, allocations
        ),
        "stored": stored_path,
    }
    restated_prices = [
        (
            1,
            timestamp_at(1),
            days[3],
            [{"ticker": "A", "close": 15.0}, {"ticker": "B", "close": 10.0}],
        )
    ]
    downloads_path = write_parquet(
        tmp_path / "downloads.parquet", schemas.PRICE_DOWNLOADS, restated_prices
    )
    run("refresh-curves", **files, capital=100, output=tmp_path)
    for _ in range(2):
        upkeep.merge_prices(spark, downloads_path, str(tmp_path))
        # Use a different starting capital to detect any curve that is recomputed from scratch.
        run("refresh-curves", **files, capital=7, output=tmp_path)
        expected = [
            (m, "s", day, 150.0 if m == "a" and day >= days[3] else 100.0)
            for m in "ab"
            for day in days
        ]
        assert_same_rows(curve_table(spark, str(tmp_path)).read(), expected)
    assert curve_table(spark, str(tmp_path)).changes(0, 2).count() == 3
