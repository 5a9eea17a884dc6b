"""Parse a stream of raw lines into a clean, deduplicated comment extract."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickerchorus.functions.dates import SECONDS_PER_DAY
from tickerchorus.operators.archive import split_lines
from tickerchorus.operators.comments import is_usable
from tickerchorus.runtime import run_concurrently, materialize
from tickerchorus.sources import schemas
from tickerchorus.sources.files import Location
from tickerchorus.sources.formats import JSON_OPTIONS, empty_dataframe, write_json_lines
from tickerchorus.sources.versions import list_committed_versions, publish
from tickerchorus.streaming.running import start

_DEDUP_KEY_SCHEMA = schemas.schema(second=schemas.LONG, delivery=schemas.BINARY)
_DIGEST_SCHEMA = schemas.schema(
    _DEDUP_KEY_SCHEMA, batch=schemas.LONG, period=schemas.LONG
)
_PERIOD_SECONDS = 28 * SECONDS_PER_DAY
# Periods wrap modulo this value, which caps the partition count for widely scattered retrieval times.
_NUM_PERIOD_PARTITIONS = 1024


def start_comment_extract(
    lines: DataFrame, folder: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Append deduplicated usable records to gzip JSON lines, and quarantine malformed lines.

    The deduplication key is comment id, retrieval time and raw text. Duplicates within a batch are dropped before the
    shuffle. Earlier records are tracked as digests in Parquet, partitioned by retrieval time, so a batch reads only
    the four-week periods that it covers. Output is versioned by batch id, which makes replays idempotent.
    """
    spark = lines.sparkSession
    digest = F.unhex(
        F.sha2(
            F.concat_ws(":", "comment_id", F.unix_micros("retrieved_at"), "line"), 256
        )
    )
    dedup_cols = {
        "second": F.coalesce(F.unix_seconds("retrieved_at"), F.lit(0)),
        "delivery": digest,
    }

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df, malformed_df = split_lines(batch_df.withColumns(dedup_cols))
        deduped_df = (
            parsed_df.filter(is_usable())
            .select(*schemas.DELIVERIES.names, *dedup_cols)
            .distinct()
        )
        _migrate_legacy_seen_table(spark, folder, batch_id)
        new_df = materialize(
            deduped_df.join(
                _read_previous_digests(parsed_df, folder, batch_id),
                _DEDUP_KEY_SCHEMA.names,
                "left_anti",
            )
        )
        writers = {
            "extract": partial(write_json_lines, new_df.drop(*dedup_cols)),
            "quarantine": malformed_df.write.parquet,
        }
        run_concurrently(
            spark,
            partial(_append_digests, new_df, folder, batch_id),
            *(
                partial(publish, spark, f"{folder}/{name}", write, number=batch_id)
                for name, write in writers.items()
            ),
        )

    return [
        start(
            spark,
            lines.writeStream.foreachBatch(append_batch),
            f"{folder}/checkpoint/lines",
            interval,
        )
    ]


def read_comment_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Read the extracted records from all committed batches."""
    return _read_batches(spark, f"{folder}/extract", "json", schemas.DELIVERIES)


def read_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the quarantined lines from all committed batches."""
    return _read_batches(
        spark, f"{folder}/quarantine", "parquet", schemas.MALFORMED_LINES
    )


def _period_partition() -> Column:
    return F.pmod(F.floor(F.col("second") / _PERIOD_SECONDS), _NUM_PERIOD_PARTITIONS)


def _append_digests(rows: DataFrame, folder: str, batch_id: int) -> None:
    digests_df = rows.select(
        *_DEDUP_KEY_SCHEMA.names,
        F.lit(batch_id).cast("long").alias("batch"),
        _period_partition().alias("period"),
    )
    digests_df.hint("rebalance", "period").write.parquet(
        f"{folder}/digests", mode="append", partitionBy="period"
    )


def _read_previous_digests(rows: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """Read earlier digests for the periods in ``rows``, excluding any from an interrupted attempt at this batch."""
    spark = rows.sparkSession
    job_location = Location(rows.sparkSession, folder)
    if not job_location.find("digests"):
        return empty_dataframe(spark, _DIGEST_SCHEMA)
    periods = rows.agg(F.collect_set(_period_partition())).first()[0]
    digests_df = spark.read.schema(_DIGEST_SCHEMA).parquet(
        f"{job_location.as_glob()}/digests"
    )
    return digests_df.filter(
        F.col("period").isin(periods) & (F.col("batch") < batch_id)
    )


def _migrate_legacy_seen_table(spark: SparkSession, folder: str, batch_id: int) -> None:
    """Run a one-time migration of digests from the legacy versioned ``seen`` folder, if there is one."""
    if Location(spark, folder).find("digests/_ADOPTED"):
        return
    if paths := [
        version.path
        for version in list_committed_versions(spark, f"{folder}/seen")
        if version.number < batch_id
    ]:
        _append_digests(
            spark.read.schema(_DEDUP_KEY_SCHEMA)
            .parquet(*paths, recursiveFileLookup=True)
            .distinct(),
            folder,
            -1,
        )
        Location(spark, f"{folder}/digests/_ADOPTED").touch()


def _read_batches(
    spark: SparkSession, folder: str, file_format: str, schema: StructType
) -> DataFrame:
    paths = list(
        {
            version.number: version.path
            for version in list_committed_versions(spark, folder)
        }.values()
    )
    return (
        spark.read.load(paths, file_format, schema, **JSON_OPTIONS)
        if paths
        else empty_dataframe(spark, schema)
    )
