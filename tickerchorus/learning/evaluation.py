"""Single-row reports of a model's evaluation metrics on the held-out months."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerchorus.sources.formats import read_parquet
from tickerchorus.sources.versions import resolve_current_path, publish_parquet

log = logging.getLogger(__name__)


def rate(condition: Column, among: Column | None = None) -> Column:
    """Aggregate to the fraction of rows that meet a condition, or null if there are no rows."""
    indicator = condition.cast("double")
    return F.avg(indicator if among is None else F.when(among, indicator))


def write_report(metrics_df: DataFrame, folder: str) -> None:
    """Write the metrics to the model's folder and log them."""
    path = publish_parquet(metrics_df, f"{folder}/report")
    if log.isEnabledFor(logging.INFO):
        report_df = read_parquet(metrics_df.sparkSession, path, metrics_df.schema)
        log.info(
            "Held-out figures of the model in %s: %s",
            folder,
            report_df.first().asDict(),
        )


def read_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest metrics that a training job wrote to ``folder``."""
    return spark.read.parquet(resolve_current_path(spark, f"{folder}/report"))
