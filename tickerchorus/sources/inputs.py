"""Readers for user-supplied input files.

A path that ends in ``.parquet`` is read as Parquet. Otherwise comments are JSON lines, and symbol
lists, word lists and prices are CSV with a header.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tickerchorus import defaults
from tickerchorus.runtime import rebalance_if_skewed
from tickerchorus.sources import schemas
from tickerchorus.sources.files import Location
from tickerchorus.sources.formats import (
    JSON_OPTIONS,
    CsvFiles,
    InputError,
    empty_dataframe,
    quoted,
    read_json_lines,
    read_parquet,
    require_columns,
)
from tickerchorus.sources.versions import resolve_current_path

# Header names that identify the key column of an exchange list or a dictionary, in order of preference.
KEY_HEADERS = ("symbol", "Symbol")
_UNSPLITTABLE_FILE_PATTERN = r"\.(?:gz|deflate|lz4|snappy|zst)$"


def is_parquet(path: str) -> bool:
    """Return whether a path names a Parquet file or folder."""
    return PurePosixPath(path).suffix == ".parquet"


def read_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read comments, raw lines, labels or downloads from JSON lines or Parquet."""
    return (read_parquet if is_parquet(path) else read_json_lines)(spark, path, schema)


def read_scorable(
    spark: SparkSession, path: str, score_fields: Sequence[str] = ()
) -> DataFrame:
    """Read the extract columns plus any additional numeric ``score_fields``, which must exist in the input."""
    extra_fields = dict.fromkeys(
        (name for name in score_fields if name not in schemas.EXTRACT.names),
        schemas.DOUBLE,
    )
    if extra_fields:
        require_fields(spark, path, list(extra_fields))
    if extra_fields and is_parquet(path):
        file_schema = spark.read.parquet(resolve_current_path(spark, path)).schema
        extra_fields = {name: file_schema[name].dataType for name in extra_fields}
    return read_records(spark, path, schemas.schema(schemas.EXTRACT, **extra_fields))


def rebalance_records(df: DataFrame, path: str) -> DataFrame:
    """Apply :func:`rebalance_if_skewed` to records from ``path``. For JSON, use file sizes to avoid a full scan."""
    if is_parquet(path):
        return rebalance_if_skewed(df)
    spark = df.sparkSession
    files_df = Location(spark, resolve_current_path(spark, path)).files()
    unsplittable_bytes = F.when(
        F.col("path").rlike(_UNSPLITTABLE_FILE_PATTERN), F.col("length")
    ).otherwise(0)
    return rebalance_if_skewed(
        df, loads=files_df.agg(F.max(unsplittable_bytes), F.sum("length"))
    )


def stream_records(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = defaults.FILES_PER_BATCH,
) -> DataFrame:
    """Read the files that arrive at ``path`` as a stream."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source accepts a single file only as a glob, but partition discovery works only without one.
    location = Location(spark, path)
    pattern = location.as_glob() + "{}" if location.is_file() else str(path)
    return (
        reader.parquet(pattern)
        if is_parquet(path)
        else reader.options(**JSON_OPTIONS).json(pattern)
    )


def require_fields(spark: SparkSession, path: str, required: Sequence[str]) -> None:
    """Raise if the records at ``path`` lack a required field, which an explicit schema would silently read as null."""
    source_path = resolve_current_path(spark, path)
    if is_parquet(path):
        require_columns(spark.read.parquet(source_path).columns, required, path)
        return
    lines_df = spark.read.text(source_path)
    keys_df = lines_df.select(F.json_object_keys("value").alias("names"))
    missing = [
        name
        for name in required
        if name.lower() not in map(str.lower, lines_df.columns[1:])
    ]
    # JSON writers omit null fields, so a field may first appear on any line. Each scan stops at its first match.
    while missing and (
        matched_row := keys_df.filter(F.arrays_overlap("names", F.lit(missing))).first()
    ):
        missing = [name for name in missing if name not in matched_row.names]
    if missing and not lines_df.isEmpty():
        require_columns((), missing, path)


def read_list(
    spark: SparkSession, path: str, schema: StructType, key_headers: Sequence[str] = ()
) -> DataFrame:
    """Read a symbol or word list, matching columns to ``schema`` by name.

    With ``key_headers``, the first column of ``schema`` is read from the first of those headers present in the CSV
    file, falling back to the file's first column.
    """
    if is_parquet(path):
        require_fields(spark, path, schema.names)
        return read_parquet(spark, path, schema)
    files = CsvFiles(spark, [str(path)])
    if not key_headers or not files.header:
        return files.read(schema)
    key_column = next(
        (name for name in key_headers if name in files.header), files.header[0]
    )
    return files.read(schema, headings={schema.names[0]: key_column})


def read_listings(
    spark: SparkSession, paths: Sequence[str] | Mapping[str, str]
) -> DataFrame:
    """Read ``(symbol, exchange)`` listings from an exchange-to-path mapping or files named after their exchange."""

    def read_exchange(exchange: str, path: str) -> DataFrame:
        if is_parquet(path):
            return read_list(spark, path, schemas.LISTINGS)
        symbols_df = read_list(
            spark, path, schemas.schema(symbol=schemas.STRING), KEY_HEADERS
        )
        return symbols_df.withColumn("exchange", F.lit(exchange))

    sources = (
        paths.items()
        if isinstance(paths, Mapping)
        else [(PurePosixPath(path).stem, path) for path in paths]
    )
    listing_dfs = [read_exchange(exchange, path) for exchange, path in sources]
    return (
        reduce(DataFrame.unionByName, listing_dfs)
        if listing_dfs
        else empty_dataframe(spark, schemas.LISTINGS)
    )


def read_excluded_symbols(spark: SparkSession, path: str | None) -> DataFrame:
    """Read the symbols that never count as tickers; without a path, use the default list."""
    if path is None:
        return spark.range(1).select(
            F.explode(F.lit(list(defaults.EXCLUDED_SYMBOLS))).alias("ticker")
        )
    return read_list(
        spark, path, schemas.EXCLUDED_SYMBOLS, ("ticker", "Ticker", *KEY_HEADERS)
    )


def read_lexicon(spark: SparkSession, model: str, path: str) -> DataFrame:
    """Read one model's word list. Lexicons need a ``word`` column; a dictionary is keyed like an exchange list."""
    if model not in schemas.LEXICONS:
        raise InputError(
            f"Unknown model {model!r}; choose from {', '.join(schemas.LEXICONS)}."
        )
    return read_list(
        spark,
        path,
        schemas.LEXICONS[model],
        KEY_HEADERS if model == "dictionary" else (),
    )


def read_prices(spark: SparkSession, path: str, *, wide: bool = False) -> DataFrame:
    """Read adjusted closes as ``(date, ticker, close)``.

    A ``wide`` CSV file has a date column and one column per ticker, the way download tools export it. A close
    that cannot be read is a missing one, but a date that is not ISO fails the job.
    """
    if is_parquet(path):
        require_fields(spark, path, schemas.PRICES.names)
        return read_parquet(spark, path, schemas.PRICES)
    error_message = F.concat(
        F.lit(f"{path} has a date that is not YYYY-MM-DD: "), "date"
    )
    validated_date = F.when(
        _has_invalid_date(), F.raise_error(error_message)
    ).otherwise(_parse_iso_date())
    return _read_raw_prices(spark, path, wide).withColumn("date", validated_date)


def check_prices(spark: SparkSession, path: str, *, wide: bool = False) -> None:
    """Validate prices eagerly, raising for any error that would fail a downstream read."""
    if is_parquet(path):
        require_fields(spark, path, schemas.PRICES.names)
    elif (
        invalid_row := _read_raw_prices(spark, path, wide)
        .filter(_has_invalid_date())
        .first()
    ):
        raise InputError(
            f"{path} has a date that is not YYYY-MM-DD: {invalid_row.date}"
        )


def _read_raw_prices(spark: SparkSession, path: str, wide: bool) -> DataFrame:
    files = CsvFiles(spark, [resolve_current_path(spark, path)])
    tickers = [name for name in files.header if name.lower() != "date"]
    if wide and (not tickers or {"ticker", "close"} & set(map(str.lower, tickers))):
        raise InputError(f"{path} does not have one column per ticker.")
    value_fields = (
        [StructField(ticker, schemas.DOUBLE) for ticker in tickers]
        if wide
        else schemas.PRICES[1:]
    )
    df = files.read(
        StructType([StructField("date", schemas.STRING), *value_fields]),
        strict=False,
        multi_line=False,
    )
    return (
        df.unpivot("date", list(map(quoted, tickers)), "ticker", "close")
        if wide
        else df
    )


def _parse_iso_date() -> Column:
    return F.when(
        F.col("date").rlike(r"^\s*\d{4}-\d\d?-\d\d?(?!\d)"),
        F.col("date").try_cast("date"),
    )


def _has_invalid_date() -> Column:
    return (F.trim("date") != "") & _parse_iso_date().isNull()
