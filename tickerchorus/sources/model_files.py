"""Read and write per-model CSV files: panels, picks, weights and comparisons.

Jobs write one ``model=NAME`` folder per model. Readers also accept user-supplied files named
``NAME.csv``, and scan all models in a folder at once. Other subfolders, such as backups, are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from functools import reduce
from operator import and_, or_
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerchorus.sources import schemas
from tickerchorus.sources.files import Location
from tickerchorus.sources.formats import (
    CsvFiles,
    InputError,
    empty_dataframe,
    write_csv,
)
from tickerchorus.sources.versions import (
    DEFAULT_LABEL,
    VERSION_GLOB,
    VERSION_NAME_PATTERN,
    resolve_current_path,
    publish,
)

# Matches the names of Spark part files.
_PART_FILE_PATTERN = r"^part-\d{5,}-[0-9a-f]{8}-"
# Relative to the root folder, matches a top-level file or a file inside NAME.csv or model=NAME.
_MODEL_FILE_PATTERN = r"^(?:[^/]*\.csv/|model=[^/]*/)?[^/]+$"
# Spark's folder name for a null or empty partition value.
_NULL_MODEL_PARTITION = "model=__HIVE_DEFAULT_PARTITION__"


def model_folder(folder: str, model: str) -> str:
    """Return a model's output folder, used when models are published individually."""
    return f"{folder}/model={quote(model, safe='')}"


def publish_model(
    rows: DataFrame,
    folder: str,
    model: str,
    schema: StructType,
    label: str = DEFAULT_LABEL,
) -> str:
    """Replace one model's output with its matching ``rows``, leaving other models unchanged."""
    model_df = rows.filter(F.col("model") == model).select(schema.names)
    return publish(
        rows.sparkSession,
        model_folder(folder, model),
        lambda path: write_csv(model_df, path),
        label=label,
    )


def write_model_outputs(
    rows: DataFrame, folder: str, schema: StructType, label: str = DEFAULT_LABEL
) -> str:
    """Replace the output of all models, partitioned by model."""
    output_df = rows.select("model", *schema.names)
    return publish(
        rows.sparkSession,
        folder,
        lambda path: write_csv(output_df, path, "model"),
        label=label,
    )


def read_model_outputs(
    spark: SparkSession,
    folders: str | Sequence[str],
    schema: StructType,
    *,
    optional: Collection[str] = (),
    strict: bool = True,
) -> DataFrame:
    """Read every model's CSV files, with the model as the first column. User-supplied files may differ in layout."""
    folders = folders if isinstance(folders, list | tuple) else [folders]
    paths = [
        path for folder in folders for path in _resolve_current_paths(spark, folder)
    ]
    files = CsvFiles(spark, paths, ".csv")
    if not all(re.search(f"/{VERSION_NAME_PATTERN}$", path) for path in paths):
        df = files.read_handed_in(
            schema, _is_model_file(spark, paths), optional=optional, strict=strict
        )
    elif files.header:
        df = files.read(schema, optional=optional, strict=strict).withColumn(
            "file", F.col("_metadata.file_path")
        )
    else:
        return empty_dataframe(
            spark, schemas.schema(schemas.schema(model=schemas.STRING), schema)
        )
    with_segment_df = df.withColumn("owner", _extract_model_segment(F.col("file")))
    return with_segment_df.select(
        _decode_model_name(F.col("owner")).alias("model"), *schema.names
    )


def _resolve_current_paths(spark: SparkSession, folder: str) -> list[str]:
    """Return the current version paths, plus the folder itself if it is unversioned or has user-supplied files."""
    location = Location(spark, folder)
    if hidden_files := location.find("[_.]*.csv") or re.findall(
        r".*/[_.][^/]*\.csv$", location.path
    ):
        raise InputError(
            f"Spark skips files whose name starts with '_' or '.'; rename {', '.join(hidden_files)}."
        )
    versioned_models = sorted(
        {path.rpartition("/")[0] for path in location.find(f"model=*/{VERSION_GLOB}")}
    )
    current_paths = [
        resolve_current_path(spark, path) for path in versioned_models or [folder]
    ]
    if current_paths != [str(folder)] and location.find("{*.csv,model=*/*.csv}"):
        current_paths.append(str(folder))
    return current_paths


def _is_model_file(spark: SparkSession, paths: Sequence[str]) -> Column:
    """Return a predicate for files that match the model folder layout or were listed outside any input folder."""
    file_path = F.col("_metadata.file_path")
    roots = [
        f"{location.uri()}/"
        for location in (Location(spark, path) for path in paths)
        if location.is_folder()
    ]
    under_root = [file_path.startswith(root) for root in roots]
    matches_layout = [
        F.substr(file_path, F.lit(len(root) + 1)).rlike(_MODEL_FILE_PATTERN)
        for root in roots
    ]
    return reduce(
        or_,
        map(and_, under_root, matches_layout),
        ~reduce(or_, under_root, F.lit(False)),
    )


def _extract_model_segment(file_uri: Column) -> Column:
    """Return the last path segment that is neither a part file nor a version folder."""
    file, parent, grandparent = (
        F.substring_index(F.substring_index(file_uri, "/", -n), "/", 1)
        for n in (1, 2, 3)
    )
    is_version = parent.rlike(f"^{VERSION_NAME_PATTERN}$")
    return (
        F.when(~file.rlike(_PART_FILE_PATTERN), file)
        .when(is_version, grandparent)
        .otherwise(parent)
    )


def _decode_model_name(segment: Column) -> Column:
    """Decode the model name from a URI segment, also unescaping the partition value of a ``model=`` folder."""
    name = F.when(segment.contains("%"), _percent_decode(segment)).otherwise(segment)
    stem = F.regexp_replace(name, r"\.csv$", "")
    partition_value = _percent_decode(F.substr(name, F.lit(len("model=") + 1)))
    return (
        F.when(segment == _NULL_MODEL_PARTITION, "")
        .when(segment.startswith("model="), partition_value)
        .otherwise(stem)
    )


def _percent_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
