"""Split a corpus into shards of near-equal byte size, using only DataFrame operations.

Identical texts form a group that is never split across shards. Groups are sorted by digest, which also shuffles
the corpus deterministically, and shard boundaries are chosen to minimize the size of the largest shard.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerchorus.llm.frames import text_or_empty
from tickerchorus.runtime import materialize, get_shuffle_partitions

# Each pass evaluates every capacity that this many binary search steps could probe.
BISECTIONS_PER_PASS = 12
# Byte offsets are binned into this many equal-width pages, so looking up an offset's group is an equi-join.
PAGES = 1 << 16
BOUNDARIES_PER_PLAN = 16


@dataclass(frozen=True)
class ShardPlan:
    """The size of the largest shard in bytes, and the starting digest of each shard after the first."""

    capacity: int
    cuts: tuple[bytes, ...]

    def shard(self, digest: Column) -> Column:
        """Return the shard index of the group with this digest."""
        boundaries = F.array(*map(F.lit, self.cuts)).cast("array<binary>")
        return F.size(F.filter(boundaries, lambda boundary: boundary <= digest))


def assign_shards(documents: DataFrame, shards: int = 8) -> DataFrame:
    """Return a manifest with one row per input row: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    The size is the text's UTF-8 byte length plus one for a separator. Slots are numbered from 0 in each shard,
    ordered by digest and then id. Null texts are treated as empty, null ids sort first in their group, duplicate
    rows each get a slot, and other columns are ignored. Trailing shards are empty only if there are fewer distinct
    texts than shards. Empty input returns an empty manifest.
    """
    df = materialize(_measure_documents(documents))
    df = df.withColumn("shard", _plan_shards(df, shards).shard(F.col("digest")))
    # The row id lets range partitioning split even a large run of identical rows, which avoids skew.
    offsets_df = _with_offsets(
        df, ["shard", "digest", "doc_id", "row"], F.lit(1), within=("shard",)
    )
    return offsets_df.select(
        "doc_id", "size", "text_crc32", "shard", F.col("offset").alias("slot")
    )


def write_shards(documents: DataFrame, path: str, shards: int = 8) -> ShardPlan:
    """Write the rows as Parquet to a new ``path``, partitioned into ``shard=N`` directories with files in slot order.

    An input column named ``shard`` is replaced.
    """
    plan = _plan_shards(_measure_documents(documents), shards)
    sort_cols = ["shard", _text_digest(), "doc_id"]
    sharded = documents.withColumn("shard", plan.shard(_text_digest()))
    sharded.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    ).write.partitionBy("shard").parquet(path)
    return plan


def _text_digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))


def _measure_documents(documents: DataFrame) -> DataFrame:
    return documents.select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        _text_digest().alias("digest"),
        F.monotonically_increasing_id().alias("row"),
    )


def _plan_shards(df: DataFrame, shards: int) -> ShardPlan:
    """Search for the minimum capacity at which greedy packing uses at most ``shards`` shards."""
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    groups = df.groupBy("digest").agg(F.sum("size").alias("size"))
    groups = materialize(_with_offsets(groups, ["digest"], F.col("size")))
    total_bytes, max_group_bytes = groups.agg(F.sum("size"), F.max("size")).first()
    if not total_bytes:
        return ShardPlan(0, ())
    avg_shard_bytes = -(-total_bytes // shards)
    low = max(avg_shard_bytes, max_group_bytes) - 1
    high = avg_shard_bytes + max_group_bytes
    while True:
        step = -(-(high - low) // 2**BISECTIONS_PER_PASS)
        capacities = df.sparkSession.range(high, low, -step, 1).toDF("capacity")
        high, boundaries = (
            _find_feasible_capacities(capacities, groups, total_bytes, shards)
            .orderBy("capacity")
            .first()
        )
        if step == 1:
            return _split_largest_shards(
                ShardPlan(high, tuple(map(bytes, boundaries))), groups, shards
            )
        low = max(low, high - step)


def _split_largest_shards(plan: ShardPlan, groups: DataFrame, shards: int) -> ShardPlan:
    """Bisect the largest splittable shard until no shard is empty, leaving the capacity unchanged.

    A group larger than the average shard can determine the capacity, so greedy packing uses too few shards.
    """
    offset = F.col("offset")
    while len(plan.cuts) + 1 < shards:
        shard_stats = groups.groupBy(plan.shard(F.col("digest")).alias("shard")).agg(
            F.min(offset).alias("begin"),
            F.sum("size").alias("bytes"),
            F.count("*").alias("groups"),
        )
        largest = (
            shard_stats.filter(F.col("groups") > 1)
            .orderBy(F.desc("bytes"), "shard")
            .first()
        )
        if largest is None:
            break
        candidates = groups.filter(
            offset.between(largest.begin + 1, largest.begin + largest.bytes - 1)
        )
        split_point = candidates.orderBy(
            F.abs(2 * (offset - largest.begin) - largest.bytes), offset
        ).first()
        plan = ShardPlan(
            plan.capacity, tuple(sorted([*plan.cuts, bytes(split_point.digest)]))
        )
    return plan


def _find_feasible_capacities(
    capacities: DataFrame, groups: DataFrame, total_bytes: int, shards: int
) -> DataFrame:
    """Pack the shards greedily for all candidate capacities at once, and keep the capacities that fit every group.

    A full shard ends before the group containing its first overflowing byte, so one lookup finds each boundary.
    Only the candidates are broadcast, and there are at most ``2 ** BISECTIONS_PER_PASS`` of them.
    """
    page_bits = (total_bytes // PAGES).bit_length()
    start = F.col("offset")
    end = F.col("offset") + F.col("size")
    pages = F.sequence(F.shiftright(start, page_bits), F.shiftright(end - 1, page_bits))
    paged_groups = groups.withColumn("page", F.explode(pages))
    overflow = F.col("filled") + F.col("capacity")
    target = F.least(overflow, F.lit(total_bytes - 1))
    join_condition = (
        (F.col("page") == F.shiftright(target, page_bits))
        & (start <= target)
        & (target < end)
    )
    boundaries = F.when(
        overflow < total_bytes, F.array_append("cuts", F.col("digest"))
    ).otherwise(F.col("cuts"))

    candidates = capacities.withColumns(
        {"filled": F.lit(0), "cuts": F.array().cast("array<binary>")}
    )
    for shard in range(1, shards):
        candidates = paged_groups.join(F.broadcast(candidates), join_condition)
        candidates = candidates.select(
            "capacity", start.alias("filled"), boundaries.alias("cuts")
        )
        if shard % BOUNDARIES_PER_PLAN == 0:
            candidates = materialize(candidates)
    return candidates.filter(overflow >= total_bytes).select("capacity", "cuts")


def _with_offsets(
    df: DataFrame, sort_cols: list[str], weight: Column, within: tuple[str, ...] = ()
) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``weight``, without moving all rows into a single partition.

    Rows are range-partitioned, and each partition adds the total of the preceding ones. The checkpoint freezes the
    sampled range bounds. The broadcast totals have one row per shuffle partition, plus one per value of ``within``.
    """
    partitioned = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *sort_cols
    )
    partitioned = materialize(
        partitioned.withColumns({"range": F.spark_partition_id(), "weight": weight})
    )

    def exclusive_prefix_sum(partition_by: list[str], order_by: list[str]) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("weight").over(window) - F.col("weight")

    keys = [*within, "range"]
    totals = partitioned.groupBy(keys).agg(F.sum("weight").alias("weight"))
    base_offsets = totals.select(
        *keys, exclusive_prefix_sum(list(within), ["range"]).alias("base")
    )
    offset = F.col("base") + exclusive_prefix_sum(keys, sort_cols)
    return partitioned.join(F.broadcast(base_offsets), keys).select(
        *df.columns, offset.alias("offset")
    )
