"""Replace an output atomically, without deleting earlier versions.

Each write goes to a new numbered folder and ends with a commit marker. Readers use the latest
folder that has the marker. An interrupted job therefore leaves the previous version current,
and a successful one replaces it atomically, even on an object store.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickerchorus.sources.files import Location

COMMIT_MARKER = "_FINISHED"
DEFAULT_LABEL = "run"
VERSION_NAME_PATTERN = r"v(\d{8})-([0-9a-z]+)-[0-9a-f]{8}"
VERSION_GLOB = "v" + "[0-9]" * 8 + "-*-" + "[0-9a-f]" * 8


@dataclass(frozen=True, order=True)
class Version:
    """A committed write. The label identifies the type of write."""

    number: int
    label: str
    path: str


def list_committed_versions(spark: SparkSession, folder: str) -> list[Version]:
    """List the committed versions in a folder, oldest first."""
    versions = []
    for marker in Location(spark, folder).find(f"{VERSION_GLOB}/{COMMIT_MARKER}"):
        path = marker.removesuffix(f"/{COMMIT_MARKER}")
        if match := re.search(f"/{VERSION_NAME_PATTERN}$", path):
            versions.append(Version(int(match[1]), match[2], path))
    return sorted(versions)


def get_current_version(spark: SparkSession, folder: str) -> Version | None:
    """Return the latest committed version, or None if there is none."""
    return max(list_committed_versions(spark, folder), default=None)


def resolve_current_path(spark: SparkSession, path: str) -> str:
    """Return the path of the latest committed version, or ``path`` itself if it is unversioned."""
    if version := get_current_version(spark, path):
        return version.path
    if Location(spark, path).find(VERSION_GLOB):
        raise FileNotFoundError(f"{path} holds only unfinished output.")
    return str(path)


def publish(
    spark: SparkSession,
    folder: str,
    write: Callable[[str], None],
    *,
    label: str = DEFAULT_LABEL,
    number: int | None = None,
) -> str:
    """Call ``write`` to create a new version in ``folder``, then commit it and return its path."""
    if number is None:
        latest_version = get_current_version(spark, folder)
        number = latest_version.number + 1 if latest_version else 0
    name = f"v{number:08d}-{label}-{uuid.uuid4().hex[:8]}"
    if not re.fullmatch(VERSION_NAME_PATTERN, name):
        raise ValueError(
            f"A label consists of digits and lower-case letters, not {label!r}."
        )
    path = f"{Location(spark, folder).path}/{name}"
    write(path)
    Location(spark, f"{path}/{COMMIT_MARKER}").touch()
    return path


def publish_parquet(rows: DataFrame, folder: str, *partition_by: str) -> str:
    """Replace the Parquet table in ``folder`` with ``rows``."""
    return publish(
        rows.sparkSession, folder, rows.write.partitionBy(*partition_by).parquet
    )
