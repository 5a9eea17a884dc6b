"""Column and DataFrame helpers shared by the corpus operators."""

import uuid
from collections.abc import Callable, Iterable
from typing import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerchorus.functions.arrays import evaluate_once
from tickerchorus.llm.batches import slice_by_weight

Kernel = Callable[[pa.Array], pa.Array]

SLICE_BYTES = 1 << 19
MAX_BROADCAST_BYTES = 16 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``NAME.parquet`` from a folder of tables."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def balanced(df: DataFrame) -> DataFrame:
    """Repartition a skewed Parquet scan, where one partition has at least twice the average rows per core.

    Heavy duplication can cause such skew. The check reads no columns and uses only DataFrame operations.
    A scan without skew is returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    partition_sizes = (
        df.select(F.spark_partition_id().alias("split")).groupBy("split").count()
    )
    num_partitions, max_rows, total_rows = partition_sizes.agg(
        F.count("*"), F.max("count"), F.sum("count")
    ).first()
    return (
        df.repartition(max(cores, num_partitions))
        if num_partitions and max_rows * cores >= 2 * total_rows
        else df
    )


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def row_key(id_column: str = "doc_id", *content_columns: str) -> Column:
    """Build a join key that distinguishes rows even with null or duplicate ids. Identical rows share a key."""
    checksums = [
        F.xxhash64(name).alias(f"checksum_{i}")
        for i, name in enumerate(content_columns or ["text"])
    ]
    return F.struct(F.col(id_column).alias("id"), *checksums)


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small enough; otherwise leave it for a shuffle join."""
    return F.broadcast(df) if size_bytes <= MAX_BROADCAST_BYTES else df


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with the caller's columns."""
    return f"working_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields as columns, replacing columns of the same names."""
    name = temp_column_name()
    # Catalyst neither inlines a generator's output nor pushes down filters on it.
    df = df.withColumn(name, F.explode(F.array(struct_column)))
    return df.withColumns(
        {field: F.col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def iter_small_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split a task's record batches into smaller ones, based on the byte size of a binary column."""
    for batch in batches:
        for row_slice in slice_by_weight(
            pc.binary_length(batch[column]).to_numpy(), SLICE_BYTES
        ):
            yield batch[row_slice]


def map_slices(
    kernel: Kernel,
    return_type: str,
    values: Column,
    size: Kernel,
    limit: int = SLICE_BYTES,
) -> Column:
    """Apply ``kernel`` as an Arrow UDF to small slices of rows to limit memory usage. Values are never split."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_by_weight(size(batch).to_numpy(), limit):
                yield kernel(batch[row_slice])

    return F.arrow_udf(apply, return_type)(values)


def map_texts(
    kernel: Kernel,
    return_type: str,
    column: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``kernel`` to batches of whole texts as UTF-8 bytes. Nulls are treated as empty strings."""
    return map_slices(
        kernel,
        return_type,
        text_or_empty(column).cast("binary"),
        pc.binary_length,
        slice_bytes,
    )


def array_prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running sum or maximum, in O(log n) passes."""

    def scan(initial: Column) -> Column:
        passes = F.sequence(F.lit(0), F.floor(F.log2(F.size(initial) + 1)).cast("int"))
        strides = F.transform(passes, lambda n: F.pow(2, n).cast("int"))
        return F.aggregate(strides, initial, scan_step)

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    return evaluate_once(values, scan)
