"""Tests for rebalancing skewed input partitions."""

from pyspark.sql import functions as F

from tickerchorus.llm.frames import balanced


def test_skewed_input_is_repartitioned_evenly(spark):
    parallelism = spark.sparkContext.defaultParallelism
    balanced_df = balanced(
        spark.range(100 * parallelism, numPartitions=1).toDF("split")
    )
    partition_counts_df = (
        balanced_df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert [row["count"] for row in partition_counts_df.collect()] == [
        100
    ] * parallelism


def test_balanced_and_empty_inputs_are_returned_unchanged(spark):
    parallelism = spark.sparkContext.defaultParallelism
    for df in (
        spark.range(100 * parallelism, numPartitions=parallelism),
        spark.range(0),
    ):
        assert balanced(df) is df
