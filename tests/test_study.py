"""Test individual stages and the end-to-end study through the CLI, using a small synthetic archive."""

import gzip
import json
import uuid
from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.support import assert_same_rows, bytes_read, run, write_text
from tickerchorus.jobs import stages
from tickerchorus.operators.comments import CommentSelection
from tickerchorus.sources import schemas
from tickerchorus.sources.formats import read_json_lines
from tickerchorus.sources.model_files import read_model_outputs
from tickerchorus.sources.versions import list_committed_versions
from tickerchorus.streaming.signals import read_portfolio_weights

# AAA scores 11 and BBB 3, which smoothing turns into weights of 0.75 and 0.25.
BODIES = (
    ["$AAA has gains"] * 11
    + ["BBB has gains too"] * 3
    + ["BBB reports\ntoday"] * 7
    + ["IT has gains now"] * 12
)
EXPECTED_COMPARISON = [
    ("dictionary", "portfolio", "stocks", date(2024, 2, 1), 10000.0, 1.0),
    ("dictionary", "portfolio", "stocks", date(2024, 2, 29), 16250.0, 1.625),
    ("dictionary", "benchmark", "SPY", date(2024, 2, 1), 100.0, 1.0),
    ("dictionary", "benchmark", "SPY", date(2024, 2, 29), 110.0, 1.1),
]


@pytest.fixture
def files(spark, tmp_path):
    records = [
        {"subreddit": "stocks", "body": body, "score": 2, "outside": 0.5}
        for body in [*BODIES, "[removed]"]
    ]
    lines = "".join(json.dumps(record) + "\n" for record in records)
    for month in (1, 7):
        write_text(tmp_path / f"archive/year=2024/month={month}/comments.json", lines)
    return {
        "archive": f"{tmp_path}/archive",
        "listings": [
            write_text(tmp_path / "east.csv", "Name,Symbol\nAcme,AAA\nIt,IT\n"),
            write_text(tmp_path / "west.csv", "code\n bbb\n"),
        ],
        "dictionary": write_text(
            tmp_path / "tone.csv", "Word,Negative,Positive\nGAIN,0,2009\n"
        ),
        "prices": write_text(
            tmp_path / "prices.csv",
            "Date,AAA,BBB,SPY\n2024-02-01,10,20,100\n2024-02-29,20,10,110\n",
        ),
        "wide_prices": [],
    }


def test_stages_run_individually(spark, files, tmp_path):
    out = tmp_path / "out"
    run(
        "extract",
        archive=files["archive"],
        communities=[],
        fraction=1,
        output=out / "extract",
    )
    lookup_options = {name: files[name] for name in ("listings", "dictionary")}
    run("score", comments=out / "extract", **lookup_options, output=out / "panels")
    run("rank", panels=out / "panels", output=out / "picks")
    run("weigh", picks=out / "picks", output=out / "weights")
    price_options = {name: files[name] for name in ("prices", "wide_prices")}
    run(
        "backtest",
        weights=out / "weights",
        **price_options,
        benchmarks="SPY",
        output=out / "comparison",
    )
    assert list(out.glob("extract/*/part-*.json.gz"))
    assert_same_rows(
        read_model_outputs(spark, f"{out}/comparison", schemas.COMPARISON),
        EXPECTED_COMPARISON,
    )
    run(
        "extract-prices",
        weights=out / "weights",
        **price_options,
        benchmarks="SPY",
        output=out / "held",
    )
    run(
        "backtest",
        weights=out / "weights",
        prices=out / "held",
        benchmarks="SPY",
        output=out / "again",
    )
    assert_same_rows(
        read_model_outputs(spark, f"{out}/again", schemas.COMPARISON),
        EXPECTED_COMPARISON,
    )
    header, *rows = (
        next(out.glob("weights/*/model=dictionary/part-*.csv")).read_text().splitlines()
    )
    assert (
        header
        == "subreddit,year,month,ticker,monthly_mention_sentiment_score,weight,weight_pct"
    )
    assert sorted(rows) == [
        "stocks,2024,1,AAA,11.0,0.75,75.0",
        "stocks,2024,1,BBB,3.0,0.25,25.0",
    ]


def test_interrupted_study_resumes_and_changes_rerun_only_downstream_stages(
    spark, files, tmp_path, monkeypatch
):
    options = {**files, "fraction": 1, "benchmarks": "SPY", "output": tmp_path / "out"}

    def count_versions():
        stage_folders = (
            "extract",
            "panels/model=dictionary",
            "picks",
            "weights",
            "comparison",
        )
        return [
            len(list_committed_versions(spark, f"{tmp_path}/out/{folder}"))
            for folder in stage_folders
        ]

    def interrupt_mid_write(spark, picks, output, label, **_):
        write_text(
            Path(output, f"v00000000-{label}-00000000/model=dictionary/part-00000.csv"),
            "subreddit,ye",
        )
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(stages, "weigh", interrupt_mid_write)
        run("study", **options)
    assert count_versions() == [1, 1, 1, 0, 0]
    assert run("study", **options) == 0
    assert count_versions() == [1, 1, 1, 1, 1]
    assert_same_rows(
        read_model_outputs(spark, f"{tmp_path}/out/comparison", schemas.COMPARISON),
        EXPECTED_COMPARISON,
    )
    run("study", **options, smoothing=5)
    assert count_versions() == [1, 1, 1, 2, 2]
    write_text(Path(files["prices"]), "Date,AAA\n2024-02-01,10\n")
    run("study", **options, smoothing=5)
    assert count_versions() == [1, 1, 1, 2, 3]


def test_same_size_edit_to_nested_file_reruns_dependent_stages(spark, files, tmp_path):
    del files["wide_prices"]
    options = {
        **files,
        "prices": tmp_path / "prices",
        "fraction": 1,
        "benchmarks": [],
        "output": tmp_path / "out",
    }
    for close in (11, 19):
        prices_csv = f"date,ticker,close\n2024-02-01,AAA,10\n2024-02-29,AAA,{close}\n"
        write_text(tmp_path / "prices/2024/closes.csv", prices_csv)
        run("study", **options)
        levels_df = read_model_outputs(
            spark, f"{tmp_path}/out/comparison", schemas.COMPARISON
        ).select("level")
        assert_same_rows(levels_df, [(10000.0,), (1000.0 * close,)])
    assert [
        len(list_committed_versions(spark, f"{tmp_path}/out/{name}"))
        for name in ("weights", "comparison")
    ] == [1, 2]


@pytest.mark.parametrize("suffix, pack", [("json", bytes), ("json.gz", gzip.compress)])
def test_scoring_reads_json_comments_once(spark, files, tmp_path, suffix, pack):
    records = (
        {"subreddit": "s", "year": 2024, "month": 1, "body": f"AAA {uuid.uuid4()}" * 3}
        for _ in range(5000)
    )
    content = pack("\n".join(map(json.dumps, records)).encode())
    num_files = 2 * spark.sparkContext.defaultParallelism
    (tmp_path / "comments").mkdir()
    for index in range(num_files):
        (tmp_path / f"comments/{index}.{suffix}").write_bytes(content)
    lookup_options = {name: files[name] for name in ("listings", "dictionary")}
    with bytes_read(spark) as get_bytes_read:
        run(
            "score",
            comments=tmp_path / "comments",
            **lookup_options,
            output=tmp_path / "panels",
        )
        assert get_bytes_read() == pytest.approx(num_files * len(content), rel=0.2)


@pytest.mark.parametrize(
    "name, text, complaint",
    [
        ("prices", None, "Missing input"),
        ("prices", "date,ticker\n", "close"),
        ("prices", "date,symbol,adj_close\n2024-02-01,AAA,1\n", "ticker, close"),
        ("prices", "date,ticker,close\n02/01/2024,AAA,1\n", "02/01/2024"),
        ("valence", "id,term,valence,boost,negator,contrast\n", "word"),
        ("dictionary", "word,positive\n", "negative"),
        (
            "archive",
            '{"subreddit":"stocks","text":"x","year":2024,"month":1}\n',
            "body",
        ),
    ],
)
def test_study_rejects_invalid_inputs_before_writing(
    files, tmp_path, capsys, name, text, complaint
):
    invalid_input = (
        write_text(tmp_path / "faulty", text) if text else tmp_path / "absent"
    )
    del files["wide_prices"]
    files["prices"] = write_text(tmp_path / "long.csv", "date,ticker,close\n")
    assert run("study", **{**files, name: invalid_input}, output=tmp_path / "out") == 1
    assert complaint in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_scoring_overwrites_only_selected_models_even_with_empty_results(
    spark, files, tmp_path
):
    options = {
        "comments": files["archive"],
        "listings": files["listings"],
        "output": tmp_path / "panels",
    }
    run(
        "score",
        **options,
        dictionary=files["dictionary"],
        supplied=["votes=score", "analyzer=outside"],
    )
    run("score", **options, dictionary=files["dictionary"], min_mentions=1000)
    panels_df = read_model_outputs(spark, f"{tmp_path}/panels", schemas.PANEL)
    assert_same_rows(
        panels_df.select("model", "sentiment"), [("votes", 2.0), ("analyzer", 0.5)] * 4
    )
    assert run("score", **options, supplied="analyzer=misspelt") == 1


def test_extract_samples_deterministically_and_overwrites_previous_output(
    spark, tmp_path
):
    record = {
        "subreddit": "stocks",
        "body": "a line\nand another",
        "year": 2024,
        "month": 6,
    }
    lines = "".join(
        json.dumps({"comment_id": index, **record}) + "\n" for index in range(4000)
    )
    archive = write_text(tmp_path / "archive.json", lines)
    output = f"{tmp_path}/extract"

    def run_extract(**options):
        stages.extract(spark, archive, output, CommentSelection(**options))
        return sorted(read_json_lines(spark, output, schemas.EXTRACT).collect())

    first_sample = run_extract()
    assert 200 < len(first_sample) == len(set(first_sample)) < 360
    assert first_sample[0][1:] == ("stocks", record["body"], None, None, 2024, 6)
    assert first_sample == run_extract() != run_extract(seed=31)


def write_picks_file(tmp_path, score):
    text = f"subreddit,year,month,ticker,monthly_mention_sentiment_score\ns,2024,1,AAA,{score}\ns,2024,1,BBB,2\n"
    return write_text(tmp_path / "picks" / "mine.csv", text)


def test_unranked_picks_are_selected_by_score(spark, tmp_path):
    weights_path = stages.weigh(
        spark, write_picks_file(tmp_path, 1), f"{tmp_path}/weights", max_holdings=1
    )
    assert_same_rows(
        read_model_outputs(spark, weights_path, schemas.WEIGHTS),
        [("mine", "s", 2024, 1, "BBB", 2.0, 1.0, 100.0)],
    )


@pytest.mark.parametrize("score", ["high", "NaN", ""])
def test_weigh_stage_fails_on_non_numeric_score(spark, tmp_path, score):
    with pytest.raises((PySparkException, Py4JJavaError)):
        stages.weigh(
            spark,
            write_picks_file(tmp_path, score),
            f"{tmp_path}/weights",
            max_holdings=1,
        )
    assert not list_committed_versions(spark, f"{tmp_path}/weights")


def test_cli_runs_catalog_query(spark, tables, tmp_path, capsys):
    assert run("query", name="time_key_audit", data=tables, output=tmp_path) == 0
    assert "misfiled" in spark.read.parquet(capsys.readouterr().out.strip()).columns


def test_stream_infers_year_and_month_from_partition_directories(
    spark, files, tmp_path
):
    options = {
        "comments": files["archive"],
        "listings": files["listings"],
        "lexicon": files["dictionary"],
    }
    run(
        "stream-weights",
        **options,
        model="dictionary",
        files_per_batch=1,
        output=tmp_path / "out",
    )
    weights_df = read_portfolio_weights(spark, f"{tmp_path}/out").select(
        "month", "ticker", "weight"
    )
    assert_same_rows(
        weights_df,
        [
            (month, *holding)
            for month in (1, 7)
            for holding in (("AAA", 0.75), ("BBB", 0.25))
        ],
    )
