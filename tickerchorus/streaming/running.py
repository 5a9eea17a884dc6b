"""Shared utilities for streaming jobs: triggers, state store configuration and deduplication."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickerchorus.operators.lookup import StreamingNotSupportedError
from tickerchorus.sources.files import Location
from tickerchorus.sources.formats import empty_dataframe
from tickerchorus.sources.inputs import stream_records

# State is never evicted, so store it on disk rather than on the heap. Explicit session settings take precedence.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_CONFIG_LOCK = threading.Lock()


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval`` (e.g. ``"1 minute"``), or processes available data and stops."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    # A query copies the session config when it starts, so these defaults only need to be set until then.
    with _CONFIG_LOCK:
        missing_config = {
            key: value
            for key, value in STATE_STORE_CONFIG.items()
            if spark.conf.get(key, None) is None
        }
        for key, value in missing_config.items():
            spark.conf.set(key, value)
        try:
            return (
                writer.option("checkpointLocation", checkpoint)
                .trigger(**trigger)
                .start()
            )
        finally:
            for key in missing_config:
                spark.conf.unset(key)


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Block until all queries have terminated. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()


def start_annotated_job(
    comments_df: DataFrame,
    annotate: Callable[[DataFrame], DataFrame],
    start_job: Callable[..., list[StreamingQuery]],
    folder: str,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Start a job on a stream of comments to which ``annotate`` adds tickers or scores, with word lists of any size.

    Small lists are applied directly to the stream. Large ones need batch-only joins, so a staging query writes each
    annotated batch to ``folder``, without the comment bodies, and the job streams those files. The job's checkpoint
    records its source files, so a folder cannot switch between direct and staged mode.
    """
    spark = comments_df.sparkSession
    staging = Location(comments_df.sparkSession, f"{folder}/annotated")
    if not staging.exists():
        try:
            return start_job(annotate(comments_df), folder=folder, interval=interval)
        except StreamingNotSupportedError as error:
            if Location(spark, f"{folder}/checkpoint").exists():
                raise ValueError(
                    f"{folder} was begun with other word lists or a higher limit on them."
                ) from error

    def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
        final_path = f"{staging.path}/batch-{batch_id}.parquet"
        temp_path = f"{staging.path}/draft-{uuid.uuid4().hex}"
        if not Location(spark, final_path).exists():
            annotate(batch_df).drop("body").write.parquet(temp_path)
            Location(spark, temp_path).rename(final_path)

    staging_query = start(
        spark,
        comments_df.writeStream.foreachBatch(stage_batch),
        f"{staging.path}/checkpoint",
        interval,
    )
    if interval is None:
        await_queries([staging_query])
    schema = annotate(empty_dataframe(spark, comments_df.schema)).drop("body").schema
    staged_df = stream_records(spark, f"{staging.as_glob()}/batch-*.parquet", schema)
    return [staging_query, *start_job(staged_df, folder=folder, interval=interval)]


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Emit one row per ``key``, regardless of how late its duplicates arrive.

    ``dropDuplicates`` on a stream has no map-side step and would send every duplicate of a hot key to
    one task. So each Arrow batch is deduplicated first, before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(key)
            yield batch.take(pc.index_in(pc.unique(keys), value_set=keys))

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )
