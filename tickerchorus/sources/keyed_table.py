"""Upserts on plain Parquet, for jobs that update a table incrementally."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerchorus.operators.key_filter import bloom_anti_join
from tickerchorus.sources import schemas
from tickerchorus.sources.files import Location
from tickerchorus.sources.formats import empty_dataframe
from tickerchorus.sources.versions import Version, list_committed_versions, publish

SNAPSHOT = "snapshot"
CHANGES = "changes"
# Spark auto-broadcasts the keys of change sets up to this size. For larger ones it may shuffle the whole snapshot.
SMALL_CHANGES_BYTES = 1 << 20


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus subsequent changes.

    An upsert writes only the changed rows and commits atomically. After
    ``compact_after`` upserts a new snapshot is written, which bounds the cost of a read.
    Rewriting a version with the same rows is idempotent, so a stream can use its batch id as the
    version and replay a batch. Keys must be non-null, and only one writer may run at a time. Files
    are sorted by ``sort_by``, so that a filter on that column skips most of their pages.

    A stream would accumulate versions indefinitely. Without ``keep_history``, compaction removes
    the versions written by this instance that are older than the previous snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        *,
        sort_by: str | None = None,
        compact_after: int = 16,
        keep_history: bool = True,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.keys = list(keys)
        self.sort_by = sort_by
        self.compact_after = compact_after
        self.keep_history = keep_history
        self._written: dict[str, int] = {}

    def version(self) -> int | None:
        """Return the latest committed version number, or None if nothing has been committed."""
        return max((version.number for version in self._versions()), default=None)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table at its latest version, or as of an earlier one."""
        snapshot, changes = self._in_force(as_of)
        if snapshot is None:
            return empty_dataframe(self.spark, self.schema)
        return self._overlaid(
            self._scan([snapshot.path], self.schema),
            [v.path for v in changes],
            self._scan,
        )

    def changes(self, after: int, until: int) -> DataFrame:
        """Return the rows upserted or deleted in versions ``(after, until]``, with any stored ``replaced`` values."""
        paths = [
            v.path
            for v in self._versions(until)
            if v.label == CHANGES and v.number > after
        ]
        return self._scan(paths, schemas.schema(self.schema, replaced=self.schema))

    def create(self, df: DataFrame, version: int = 0) -> None:
        """Write the initial snapshot. Does nothing if the table exists, so it is safe to call on a rerun."""
        if self.version() is None:
            self._write(df.select(self.schema.names), SNAPSHOT, version)

    def upsert(
        self, df: DataFrame, version: int | None = None, deleted: str | None = None
    ) -> None:
        """Upsert the rows of ``df``, and delete those for which the ``deleted`` column is true.

        An optional ``replaced`` struct column is stored with the change and returned by :meth:`changes`.
        """
        if version is None:
            latest_version = self.version()
            version = 0 if latest_version is None else latest_version + 1
        is_deleted = F.col(deleted) if deleted else F.lit(False)
        snapshot, earlier_changes = self._in_force(version - 1)
        if snapshot is None:
            self._write(
                df.filter(~is_deleted).select(self.schema.names), SNAPSHOT, version
            )
            return
        metadata_cols = [
            is_deleted.alias("_deleted"),
            F.lit(version).cast("long").alias("_version"),
        ]
        self._write(
            df.select(
                *self.schema.names, *metadata_cols, *{"replaced"} & set(df.columns)
            ),
            CHANGES,
            version,
        )
        if len(earlier_changes) + 1 >= self.compact_after:
            self._write(self._compacted(version), SNAPSHOT, version)
            if not self.keep_history:
                self._remove_own_writes(before=snapshot.number)

    def rewrite(
        self, before: DataFrame, after: DataFrame, version: int | None = None
    ) -> None:
        """Replace the stored rows ``before`` with ``after``, writing only the differences."""
        value_cols = [name for name in self.schema.names if name not in self.keys]
        old_df = before.select(*self.keys, F.struct(*value_cols).alias("old"))
        new_df = after.select(*self.keys, F.struct(*value_cols).alias("new"))
        diff_df = new_df.join(old_df, self.keys, "full").filter(
            ~F.col("new").eqNullSafe(F.col("old"))
        )
        self.upsert(
            diff_df.select(*self.keys, "new.*", F.isnull("new").alias("gone")),
            version,
            deleted="gone",
        )

    def _versions(self, as_of: int | None = None) -> list[Version]:
        unique_versions = {
            (v.number, v.label): v
            for v in list_committed_versions(self.spark, self.folder)
        }
        return [
            v for v in unique_versions.values() if as_of is None or v.number <= as_of
        ]

    def _in_force(self, as_of: int | None) -> tuple[Version | None, list[Version]]:
        versions = self._versions(as_of)
        snapshot = max((v for v in versions if v.label == SNAPSHOT), default=None)
        return snapshot, [
            v for v in versions if snapshot and v.number > snapshot.number
        ]

    def _scan(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        if not paths:
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _overlaid(
        self,
        base_df: DataFrame,
        change_paths: Sequence[str],
        scan: Callable[..., DataFrame],
    ) -> DataFrame:
        if not change_paths:
            return base_df
        changes_df = scan(
            change_paths,
            schemas.schema(
                self.schema, _deleted=schemas.BOOLEAN, _version=schemas.LONG
            ),
        )
        if (
            sum(Location(self.spark, path).size() for path in change_paths)
            <= SMALL_CHANGES_BYTES
        ):
            unchanged_df = base_df.join(changes_df, self.keys, "left_anti").select(
                self.schema.names
            )
        else:
            unchanged_df = bloom_anti_join(base_df, changes_df, self.keys).select(
                self.schema.names
            )
        if len(change_paths) > 1:
            latest_version = F.max("_version").over(Window.partitionBy(*self.keys))
            changes_df = changes_df.withColumn("_newest", latest_version).filter(
                "_version = _newest"
            )
        return unchanged_df.unionByName(
            changes_df.filter(~F.col("_deleted")).select(self.schema.names)
        )

    def _compacted(self, version: int) -> DataFrame:
        return self.read(version)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return (df.sortWithinPartitions(self.sort_by) if self.sort_by else df).write

    def _write(self, df: DataFrame, label: str, version: int) -> None:
        path = publish(
            self.spark,
            self.folder,
            self._writer(df).parquet,
            label=label,
            number=version,
        )
        self._written[path] = version

    def _remove_own_writes(self, before: int) -> None:
        for path in [path for path, number in self._written.items() if number < before]:
            Location(self.spark, path).remove()
            del self._written[path]


class RangePartitionedTable(KeyedTable):
    """A keyed table too large to scan or rewrite in full. Supports upserts but not deletes.

    Files are partitioned into ranges of ``width`` values of the integer key column ``by``. A merge reads only the
    partitions that its rows fall into, and compaction rewrites only those that changed, so each partition is read
    from the latest snapshot that contains it. Ranges wrap modulo ``MAX_RANGES`` to cap partitions for sparse keys.
    """

    MAX_RANGES = 1024

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        by: str,
        width: int,
        **options,
    ):
        super().__init__(
            spark, folder, schema, keys, sort_by=by, keep_history=True, **options
        )
        self._width = width

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table at its latest version, or as of an earlier one."""
        return self._read_ranges(F.lit(True), as_of)

    def read_near(self, df: DataFrame, as_of: int | None = None) -> DataFrame:
        """Read only the range partitions that the rows of ``df`` fall into."""
        return self._read_ranges(
            F.col("range").isin(df.agg(F.collect_set(self._range())).first()[0]), as_of
        )

    def upsert(
        self, df: DataFrame, version: int | None = None, deleted: str | None = None
    ) -> None:
        """Upsert the rows of ``df``."""
        if deleted:
            raise ValueError("Rows cannot be deleted from a ranged table.")
        super().upsert(df, version)

    def _range(self) -> Column:
        return F.pmod(F.floor(F.col(self.sort_by) / self._width), self.MAX_RANGES)

    def _read_ranges(self, partition_filter: Column, as_of: int | None) -> DataFrame:
        def scan(paths: Sequence[str], schema: StructType) -> DataFrame:
            # Each version is a separate partitioned folder; this option lets one scan span several.
            reader = self.spark.read.option("ignoreInvalidPartitionPaths", True)
            return (
                reader.schema(schemas.schema(schema, range=schemas.LONG))
                .parquet(*paths)
                .filter(partition_filter)
            )

        if not (
            snapshot_paths := [
                v.path for v in self._versions(as_of) if v.label == SNAPSHOT
            ]
        ):
            return empty_dataframe(self.spark, self.schema)
        df = scan(snapshot_paths, self.schema)
        if len(snapshot_paths) > 1:
            source_dir = F.substring_index(
                F.substring_index("_metadata.file_path", "/", -3), "/", 2
            )
            df = df.filter(
                source_dir.isin(
                    [
                        path
                        for _, path in df.groupBy("range")
                        .agg(F.max(source_dir))
                        .collect()
                    ]
                )
            )
        return self._overlaid(
            df.drop("range"), [v.path for v in self._in_force(as_of)[1]], scan
        )

    def _compacted(self, version: int) -> DataFrame:
        return self.read_near(
            self.changes(self._in_force(version - 1)[0].number, version), version
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        partitioned_df = df.withColumn("range", self._range()).hint(
            "rebalance", "range"
        )
        return partitioned_df.sortWithinPartitions(
            "range", self.sort_by
        ).write.partitionBy("range")
