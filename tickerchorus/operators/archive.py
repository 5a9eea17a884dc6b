"""Parse raw JSON lines from a collector into typed comments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerchorus.runtime import materialize
from tickerchorus.sources import schemas

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(line: Column) -> Column:
    """Check whether a line is exactly one complete JSON object. Never returns null.

    ``from_json`` ignores trailing content after the first value. To detect it, the line is wrapped
    in an array with a sentinel after it, and is valid only if the sentinel parses as the second element.
    """
    sentinel = F.xxhash64(line)
    wrapped = F.concat(
        F.lit("["), line, F.lit(',{"_seal":"'), sentinel.cast("string"), F.lit('"}]')
    )
    items = F.from_json(wrapped, "array<struct<_seal:string>>", _STRICT_JSON)
    return (
        line.isNotNull()
        & line.rlike(r"\A\s*\{")
        & F.get(items, 1)["_seal"].eqNullSafe(sentinel.cast("string"))
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into columns, or set an error ``reason`` if it is not a JSON object.

    A missing field or a value of the wrong type becomes null without affecting the other fields.
    The raw ``line`` is retained only for malformed lines.
    """
    line = F.col("line")
    # explode blocks predicate pushdown, which would otherwise re-parse the line for each downstream field filter.
    record = F.explode(
        F.array(
            F.when(
                is_json_object(line),
                F.from_json(line, schemas.ARCHIVE_RECORD, _STRICT_JSON),
            )
        )
    )
    fields = {name: F.col("record")[name] for name in schemas.ARCHIVE_RECORD.names}
    string_fields = [
        field.name
        for field in schemas.ARCHIVE_RECORD
        if field.dataType == schemas.STRING
    ]
    fields |= {
        name: _restore_number_literal(fields[name], name, line)
        for name in string_fields
    }
    reason = (
        F.when(line.isNull(), "missing")
        .when(~line.rlike(r"\S"), "blank")
        .when(~line.rlike(r"\A\s*\{"), "not an object")
        .otherwise("malformed")
    )
    error_columns = {
        "reason": F.when(F.isnull("record"), reason),
        "line": F.when(F.isnull("record"), line),
    }
    return (
        lines.withColumn("record", record)
        .withColumns(fields | error_columns)
        .drop("record")
    )


def split_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a batch into parsed comments and malformed lines with a single pass of :func:`classify_lines`."""
    classified = materialize(classify_lines(lines))
    malformed = classified.filter("reason is not null").select(
        schemas.MALFORMED_LINES.names
    )
    return classified.filter("reason is null").drop("reason", "line"), malformed


def _restore_number_literal(value: Column, field: str, line: Column) -> Column:
    """Restore the original float literal in a string field, since Spark rewrites 1711244890.0 as 1.71124489E9."""
    literals = F.regexp_extract_all(
        line, F.lit(rf'"{field}"\s*:\s*(-?\d+[.eE][-+.\deE]+)'), 1
    )
    original = F.get(
        F.filter(
            literals, lambda literal: literal.try_cast("double").cast("string") == value
        ),
        0,
    )
    return F.coalesce(
        F.when(value.rlike(r"\A-?(?:\d+\.\d+(?:E-?\d+)?|Infinity)\z"), original), value
    )
