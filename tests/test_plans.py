"""Tests for the physical plan properties that determine whether queries scale."""

import re
import shutil

import pytest
from pyspark.sql import functions as F

from tests.support import get_physical_plan, write_parquet, write_text
from tickerchorus.functions.text import WORD_PATTERN
from tickerchorus.operators.comments import select_comments
from tickerchorus.plans.catalog import QUERIES
from tickerchorus.runtime import rebalance_if_skewed
from tickerchorus.sources import inputs, schemas


@pytest.fixture(scope="module")
def plan_of(spark, tables, tmp_path_factory):
    """Return a function that plans a query over comments split evenly across files, as in a large archive."""
    folder = tmp_path_factory.mktemp("balanced")
    shutil.copytree(
        tables,
        folder,
        ignore=shutil.ignore_patterns("comments.parquet"),
        dirs_exist_ok=True,
    )
    comments_df = spark.read.parquet(f"{tables}/comments.parquet")
    comments_df.repartition(2 * spark.sparkContext.defaultParallelism).write.parquet(
        f"{folder}/comments.parquet"
    )
    return lambda name: get_physical_plan(QUERIES[name](spark, str(folder)))


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("keyed_comment_sample", 0),
        ("scored_mentions", 0),
        ("monthly_sentiment", 1),
        ("mention_spikes", 2),
    ],
)
def test_text_is_scanned_once_in_the_jvm_and_never_shuffled(plan_of, name, shuffles):
    plan = plan_of(name)
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange ") == shuffles
    assert not re.search("EvalPython|MapInArrow|Join", plan)


def test_bodies_are_searched_and_tokenized_once(plan_of):
    plan = plan_of("monthly_sentiment")
    assert plan.count("[A-Z](?<!") == plan.count(WORD_PATTERN) == 1
    assert "ReadSchema: struct<body:string,subreddit:string,year:int,month:int>" in plan
    assert "partial_sum" in plan


def test_top_k_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* 15, Partial", plan_of("point_in_time_picks"))


def test_sweep_repartitions_portfolios_once(plan_of):
    valuation_plan = plan_of("smoothing_sweep").partition("max_by(closing_capital")[2]
    assert "REPARTITION_BY_NUM" in re.search(r"Exchange .*", valuation_plan)[0]


def test_daily_values_are_never_shuffled(plan_of):
    downstream_plan, explode_node, _ = plan_of("portfolio_risk").partition(
        "Generate explode(days"
    )
    assert explode_node and "Exchange" not in downstream_plan


@pytest.mark.parametrize(
    "name",
    [
        "lag_sweep",
        "return_summary",
        "price_window",
        "mention_forward_returns",
        "model_pick_overlap",
    ],
)
def test_no_nested_loops_and_no_single_partition(plan_of, name):
    assert not re.search("Cartesian|NestedLoop|SinglePartition", plan_of(name))


def test_skew_from_duplicates_in_one_small_file_is_rebalanced(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    for index, row_count in enumerate([50_000] + [10] * (2 * cores)):
        write_parquet(
            tmp_path / f"{index}.parquet",
            schemas.EXTRACT,
            [{"body": "the same text"}] * row_count,
        )
    partition_counts_df = (
        rebalance_if_skewed(spark.read.parquet(str(tmp_path)))
        .groupBy(F.spark_partition_id())
        .count()
    )
    max_partition_rows, total_rows = partition_counts_df.agg(
        F.max("count"), F.sum("count")
    ).first()
    assert max_partition_rows <= 2 * total_rows / cores


def test_comment_selection_uses_partition_pruning_and_predicate_pushdown(
    spark, tmp_path
):
    write_text(tmp_path / "year=2024/month=1/comments.json", "{}\n")
    plan = get_physical_plan(
        select_comments(inputs.read_records(spark, str(tmp_path), schemas.ARCHIVE))
    )
    assert re.search(r"PartitionFilters: \[isnotnull\(year", plan)
    assert re.search(r"PushedFilters: \[IsNotNull\(subreddit\)", plan)


def test_backtest_scans_prices_once_for_held_tickers_and_traded_months(spark, tables):
    curves_df = QUERIES["portfolio_curves"](spark, tables)
    curves_df.collect()
    plan = get_physical_plan(curves_df).partition("Initial Plan")[0]
    assert (
        len(
            re.findall(
                r"LeftSemi.*\n(?:.*\n){1,6}?.*FileScan parquet \[date.*GreaterThanOrEqual\(date",
                plan,
            )
        )
        == 1
    )
    assert plan.count("FileScan parquet [date") == 1
