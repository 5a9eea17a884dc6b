"""CSV, JSON Lines and Parquet I/O with explicit schemas, configured to preserve text values exactly."""

from __future__ import annotations

import csv
import json
from collections.abc import Collection, Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tickerchorus.sources.files import Location
from tickerchorus.sources.versions import resolve_current_path

JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]",
    "timeZone": "UTC",
}
# Gzip files are not splittable, so cap the records per file to bound the work of each downstream read task.
GZIP_JSON_OPTIONS = {
    **JSON_OPTIONS,
    "compression": "gzip",
    "maxRecordsPerFile": 1_000_000,
}

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Unquoted empty fields are always null. A sentinel nullValue preserves a quoted "" as an empty string.
_CSV_READ_OPTIONS = {**_CSV_DIALECT, "nullValue": "\0null\0"}


class InputError(ValueError):
    """Raised when an input is missing, lacks a required column or contains an invalid value."""


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
        .limit(0)
    )


def require_paths(spark: SparkSession, paths: Collection[str]) -> None:
    """Raise ``InputError`` if any path does not exist."""
    if missing := [str(path) for path in paths if not Location(spark, path).exists()]:
        raise InputError(f"Missing input: {', '.join(missing)}")


def require_columns(
    actual_columns: Collection[str], required_columns: Collection[str], source: object
) -> None:
    """Raise ``InputError`` if any required column is missing. Matching is case-insensitive."""
    lowercase_columns = {name.lower() for name in actual_columns}
    if missing := [
        name for name in required_columns if name.lower() not in lowercase_columns
    ]:
        raise InputError(f"{source} lacks the column(s) {', '.join(missing)}.")


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file, folder or published table."""
    return (
        spark.read.schema(schema)
        .parquet(resolve_current_path(spark, path))
        .select(schema.names)
    )


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read plain or compressed JSON Lines, with partition pruning on ``year=`` and ``month=`` folders."""
    return (
        spark.read.schema(schema)
        .options(**JSON_OPTIONS)
        .json(resolve_current_path(spark, path))
        .select(schema.names)
    )


def write_json_lines(rows: DataFrame, path: str) -> None:
    """Write gzip-compressed JSON Lines to a new folder."""
    rows.write.options(**GZIP_JSON_OPTIONS).json(path)


def write_csv(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Write CSV files with headers to a new folder."""
    rows.write.options(**_CSV_DIALECT).partitionBy(*partition_by).csv(path)


class CsvFiles:
    """Reader for CSV files at or under the given paths. Resolves columns by header name, ignoring case and order."""

    def __init__(self, spark: SparkSession, paths: Sequence[str], suffix: str = ""):
        require_paths(spark, paths)
        self._spark = spark
        self._paths = list(paths)
        self._suffix = suffix
        self._listing = {"recursiveFileLookup": True, "pathGlobFilter": f"*{suffix}"}

    @cached_property
    def header(self) -> list[str]:
        """The column names in the first file's header."""
        first_lines = (
            Location(self._spark, path).first_line(self._suffix) for path in self._paths
        )
        return _parse_csv_line(next(filter(None, first_lines), ""))

    def read(
        self,
        schema: StructType,
        *,
        headings: Mapping[str, str] | None = None,
        optional: Collection[str] = (),
        strict: bool = True,
        multi_line: bool = True,
    ) -> DataFrame:
        """Read only the columns in ``schema``. A header mismatch between files fails the job.

        ``headings`` maps schema field names to source column names where they differ. Missing ``optional``
        columns are filled with nulls. A type mismatch fails the job if ``strict`` and yields null otherwise.
        ``multi_line`` allows line breaks in values but makes the files unsplittable.
        """
        source_columns = [(headings or {}).get(name, name) for name in schema.names]
        column_indices = _resolve_column_indices(
            self.header, source_columns, optional, ", ".join(self._paths)
        )
        return self._read_typed(self.header, schema, column_indices, strict, multi_line)

    def read_handed_in(
        self,
        schema: StructType,
        file_filter: Column,
        *,
        optional: Collection[str] = (),
        strict: bool = True,
    ) -> DataFrame:
        """Like :meth:`read`, but allow headers to differ between files and add a source ``file`` column.

        ``file_filter`` is a predicate on ``_metadata.file_path``; non-matching files are never opened. A pre-scan of
        the raw lines detects each file's header and which files are unsplittable because of multiline values.
        """
        file_metadata_df = self._first_look(file_filter)
        multi_line_files_agg = F.collect_list(
            F.when(F.col("multi_line"), F.col("file"))
        )
        header_groups = (
            file_metadata_df.groupBy("header")
            .agg(F.min("file").alias("example"), multi_line_files_agg.alias("whole"))
            .collect()
        )
        indices_by_header = {
            row.header: _resolve_column_indices(
                _parse_csv_line(row.header), schema.names, optional, row.example
            )
            for row in header_groups
        }
        if not indices_by_header:
            return empty_dataframe(
                self._spark, StructType([*schema, StructField("file", StringType())])
            )

        def read_files(predicate: Column, multi_line: bool) -> DataFrame:
            if len(indices_by_header) > 1:
                return self._read_by_own_header(
                    file_metadata_df,
                    indices_by_header,
                    schema,
                    strict,
                    multi_line,
                    predicate,
                )
            ((header, column_indices),) = indices_by_header.items()
            df = self._read_typed(
                _parse_csv_line(header), schema, column_indices, strict, multi_line
            )
            return df.filter(predicate).withColumn("file", _source_file_path())

        if multi_line_files := [file for row in header_groups for file in row.whole]:
            return read_files(
                file_filter & ~_source_file_path().isin(multi_line_files), False
            ).unionByName(read_files(_source_file_path().isin(multi_line_files), True))
        return read_files(file_filter, False)

    def _first_look(self, file_filter: Column) -> DataFrame:
        line = F.col("value")
        lines_df = (
            self._spark.read.options(**self._listing)
            .text(self._paths)
            .filter(file_filter & (F.trim(line) != ""))
        )
        line_sort_key = F.struct(
            "_metadata.file_block_start", F.monotonically_increasing_id()
        )
        has_unbalanced_quotes = line.contains('"') & (
            F.regexp_count(line, F.lit('"')) % 2 == 1
        )
        lines_by_file = lines_df.select(
            line, _source_file_path().alias("file"), line_sort_key.alias("place")
        ).groupBy("file")
        return lines_by_file.agg(
            F.min_by(line, "place").alias("header"),
            F.bool_or(has_unbalanced_quotes).alias("multi_line"),
        )

    def _read_typed(
        self,
        header: list[str],
        schema: StructType,
        column_indices: list[int | None],
        strict: bool,
        multi_line: bool,
    ) -> DataFrame:
        types_by_index = {
            index: field.dataType for index, field in zip(column_indices, schema)
        }
        has_valid_names = all(header) and len({name.lower() for name in header}) == len(
            header
        )
        column_names = (
            header
            if has_valid_names
            else [f"_c{index}" for index in range(len(header))]
        )
        read_schema = StructType(
            [
                StructField(name, types_by_index.get(index, StringType()))
                for index, name in enumerate(column_names)
            ]
        )
        mode = "FAILFAST" if strict else "PERMISSIVE"
        df = self._scan(
            read_schema,
            enforceSchema=not has_valid_names,
            mode=mode,
            multiLine=multi_line,
        )

        def project_field(field: StructField, index: int | None) -> Column:
            column = (
                F.lit(None).cast(field.dataType)
                if index is None
                else F.col(quoted(column_names[index]))
            )
            return column.alias(field.name)

        return df.select(*map(project_field, schema, column_indices))

    def _read_by_own_header(
        self,
        file_metadata_df: DataFrame,
        indices_by_header: dict,
        schema: StructType,
        strict: bool,
        multi_line: bool,
        file_filter: Column,
    ) -> DataFrame:
        """Read rows using the largest header's column count, then map values to fields by each file's header."""
        max_columns = max(len(_parse_csv_line(header)) for header in indices_by_header)
        string_schema = StructType(
            [StructField(f"_c{index}", StringType()) for index in range(max_columns)]
        )
        df = self._scan(string_schema, multiLine=multi_line).filter(file_filter)
        column_indices = F.from_json(
            F.lit(json.dumps(indices_by_header)), "map<string, array<int>>"
        )[F.col("header")]

        def project_field(index: int, field: StructField) -> Column:
            raw_value = F.get("cells", F.col("positions")[index])
            return (raw_value.cast if strict else raw_value.try_cast)(
                field.dataType
            ).alias(field.name)

        return (
            df.select(
                F.array(*string_schema.names).alias("cells"),
                _source_file_path().alias("file"),
            )
            .join(
                file_metadata_df.select("file", column_indices.alias("positions")),
                "file",
                "left",
            )
            .select(
                *(project_field(index, field) for index, field in enumerate(schema)),
                "file",
            )
        )

    def _scan(self, read_schema: StructType, **options: object) -> DataFrame:
        return (
            self._spark.read.schema(read_schema)
            .options(**(_CSV_READ_OPTIONS | self._listing | options))
            .csv(self._paths)
        )


def _source_file_path() -> Column:
    return F.col("_metadata.file_path")


def _parse_csv_line(line: str) -> list[str]:
    return next(csv.reader([line]))


def _resolve_column_indices(
    header: list[str],
    column_names: Sequence[str],
    optional: Collection[str],
    source: str,
) -> list[int | None]:
    """Return each column's index in the header, preferring an exact match over a case-insensitive one."""
    require_columns(
        header, [name for name in column_names if name not in optional], source
    )
    index_by_lowercase_name = {
        name.lower(): index for index, name in reversed(list(enumerate(header)))
    }
    return [
        (
            header.index(name)
            if name in header
            else index_by_lowercase_name.get(name.lower())
        )
        for name in column_names
    ]


def quoted(name: str) -> str:
    """Backtick-quote a column name that may contain dots or other special characters."""
    return "`" + name.replace("`", "``") + "`"
