"""Edge-case rows appended to the shared test tables. All rows, including the malformed lines, are synthetic."""

from __future__ import annotations

import json
import math
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tickerchorus.sources.dataset import TABLES

RETRIEVED_AT = datetime(2024, 3, 31, 23, 59, 59, 999_999, UTC)
FETCHED_AT = datetime(2025, 2, 27, 1, 2, 3, 4, UTC)
COMMUNITIES = ["", " stocks", 'a,"b"\\', "two\nlines", "50%/ü", "null"]
INVALID_JSON_OBJECTS = ["{} x", "{}{}", "{},{}", "{}]", "[{}]", "{'a':1}"]
BODIES = [
    "QAAA is SUPERB but $QBBB isn't very superb!!!!!",
    "QAAA's 'gains' weren't gains' losses, ' '' superb",
    "NOT SUPERB, QAAA GAINS",
    "éQAAA QAAA² QAAA_ \U0001d400QAAA but QBBB\u0301 is superb",
    "\u212aeen İt QAAA superb yet superb however dismal",
    "NA or QCCC, never not superb",
    "🚀" * 10,
    " " * 11,
    "QAAA not one bit superb. " * 2000 + "QCCC",
]


def _make_comment(comment_id: int, **overrides) -> dict:
    return {
        "comment_id": comment_id,
        "author": f"author_{comment_id % 3}",
        "body": "QAAA and QBBB have superb gains",
        "score": 1,
        "created_utc": str(1_709_251_200 + 3600 * comment_id),
        "subreddit": "stocks",
        "year": 2024,
        "month": 3,
        "retrieved_at": RETRIEVED_AT,
        **overrides,
    }


def _make_archive_line(
    line_id: int,
    comment_id: int,
    line: str | None,
    retrieved_at: datetime = RETRIEVED_AT,
) -> dict:
    return {
        "line_id": -line_id,
        "comment_id": comment_id,
        "retrieved_at": retrieved_at,
        "line": line,
    }


def _make_json_record(**fields) -> str:
    return json.dumps(
        {
            "body": "QCCC gains\r\n\u2028 again",
            "subreddit": "stocks",
            "year": 2024,
            "month": 4,
            **fields,
        }
    )


def _make_rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in values]


EDGE_CASE_ROWS = {
    "comments": [
        *(_make_comment(index, body=body) for index, body in enumerate(BODIES)),
        *(
            _make_comment(20 + index, subreddit=name)
            for index, name in enumerate(COMMUNITIES)
            for _ in range(10)
        ),
        *[_make_comment(30, author="")] * 40,
        _make_comment(31, year=1, month=1, created_utc="0", score=None),
        _make_comment(32, year=9000, month=12, created_utc="9999999999", score=2**52),
        _make_comment(33, year=2**31 - 1, month=-1),
        _make_comment(34, created_utc="1709251200\n", author=None),
        _make_comment(35, created_utc="١٧٠٩٢٥١٢٠٠"),
        _make_comment(-36, month=12, year=2023),
    ],
    "archive_lines": [
        _make_archive_line(1, 0, _make_json_record(score=7)),
        _make_archive_line(2, 1, _make_json_record(body="[deleted]"), FETCHED_AT),
        _make_archive_line(3, 50, _make_json_record(score=1)),
        _make_archive_line(4, 50, _make_json_record(score=2)),
        _make_archive_line(5, 50, _make_json_record(score=2)),
        _make_archive_line(
            6,
            51,
            _make_json_record(
                score="5",
                archived="true",
                author=12,
                created_utc=1709251200.5,
                extra={"year": 1},
            ),
        ),
        _make_archive_line(7, 52, _make_json_record(year=2**40, month=4.0)),
        _make_archive_line(8, 53, " {} "),
        *(
            _make_archive_line(20 + index, 54, line)
            for index, line in enumerate(INVALID_JSON_OBJECTS)
        ),
    ],
    "annotations": _make_rows(
        "comment_id reviewer symbol is_stock stance",
        *[(0, "first", "QAAA", True, 1)] * 3,
        (0, "second", "QAAA", False, -1),
        (1, "first", "QAAA", None, 7),
        (30, "first", "QAAA", True, 1),
    ),
    "listings": _make_rows(
        "symbol exchange",
        ("\u00a0qaaa\t", "east"),
        ("QBBB\u2028", "west"),
        ("QCCC", "east"),
        ('Q,"', "west"),
    ),
    "tone_dictionary": _make_rows(
        "word positive negative",
        ("gain", 1, None),
        ("Gain", 0, 0),
        ("ed", 0, 5),
        ("a", 3, 3),
        ("isn", 0, 1),
    ),
    "valence_lexicon": _make_rows(
        "word valence boost negator contrast",
        ("superb", 3.1, 0.1, None, None),
        ("dismal", -2.0, math.nan, True, True),
        ("bit", math.inf, -math.inf, None, None),
        ("keen", 1.0, None, None, None),
        ("''", 0.5, None, None, None),
    ),
    "polarity_lexicon": _make_rows(
        "word polarity intensity negator",
        ("superb", 1.0, 2.0, None),
        ("superb", math.nan, None, False),
        ("dismal", None, math.inf, True),
    ),
    "prices": _make_rows(
        "date ticker close",
        *(
            (date(2024, month, day), "QAAA", 10.0 + month + day / 8)
            for month in range(1, 6)
            for day in (3, 4, 15, 28)
        ),
        (date(2024, 2, 3), "QBBB", 5.0),
        (date(2024, 2, 29), "QBBB", 6.0),
        (date(2024, 3, 31), "QBBB", 7.0),
        (date(2024, 2, 3), "QCCC", math.inf),
    ),
    "allocations": _make_rows(
        "model subreddit year month ticker weight",
        ("odd 100%+", "gaps", 2023, 12, "qaaa", 2.0),
        ("odd 100%+", "gaps", 2024, 1, "QAAA", 3.0),
        ("odd 100%+", "gaps", 2024, 1, "QBBB", -1.0),
        ("odd 100%+", "gaps", 2024, 2, "QBBB", 1.0),
        ("odd 100%+", "gaps", 2024, 4, "QAAA", 1.0),
        ("odd 100%+", "", 2024, 1, "QCCC", 1.0),
        ("odd 100%+", "", 2024, 2, "QAAA", 1.0),
        ("007", "cancels", 2024, 1, "QAAA", 0.3),
        ("007", "cancels", 2024, 1, "QBBB", -0.1),
        ("007", "cancels", 2024, 1, "QBBB", -0.2),
        ("007", "unpriced", 9000, 12, " QAAA", 1.0),
        ("all faulty", None, 2024, 13, None, math.nan),
    ),
    "price_downloads": _make_rows(
        "download_id fetched_at date quotes",
        (
            -1,
            FETCHED_AT,
            date(2024, 2, 3),
            [None, {"ticker": "qbbb", "close": 5.0}, {"ticker": "QCCC", "close": 1.0}],
        ),
        (
            -2,
            FETCHED_AT,
            date(2024, 2, 3),
            [{"ticker": "QBBB", "close": 9.0}, {"ticker": "QAAA", "close": math.inf}],
        ),
    ),
}


def write_tables(
    source_dir: str, target_dir: Path, extra_rows: dict[str, list[dict]]
) -> None:
    """Copy each table and append its extra rows. Valence lexicon rows are upserted by word."""
    for name in TABLES:
        table, rows = pq.read_table(f"{source_dir}/{name}.parquet"), extra_rows.get(
            name, []
        )
        if name == "valence_lexicon":
            replaced_words = {row["word"] for row in rows}
            table = table.filter(
                [word not in replaced_words for word in table["word"].to_pylist()]
            )
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            target_dir / f"{name}.parquet",
        )
