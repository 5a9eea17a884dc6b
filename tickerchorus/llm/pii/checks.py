"""Format and checksum validators for matched PII candidates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def digit_count(value: Column) -> Column:
    """Count the ASCII digits in the value."""
    return F.regexp_count(value, F.lit("[0-9]"))


def is_card(value: Column) -> Column:
    """Check that the value has 13 to 19 digits and a valid Luhn checksum."""
    digits = F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0)).cast(
        "array<int>"
    )
    terms = F.transform(
        digits, lambda digit, i: digit + i % 2 * (digit + (digit > 4).cast("int"))
    )
    return digit_count(value).between(13, 19) & (
        F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0
    )


def is_ipv4(value: Column) -> Column:
    """Check that every octet is at most 255, ignoring leading zeros."""
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike("^0*+(?:1?[0-9]{0,2}|2[0-4][0-9]|25[0-5])$"),
    )


def is_ipv6(value: Column) -> Column:
    """Check that the address has eight groups or is compressed with exactly one ``::``."""
    return (F.regexp_count(value, F.lit("::")) == 1) | (
        F.regexp_count(value, F.lit("[^:]+")) == 8
    )


def is_phone(value: Column) -> Column:
    """Check that the value has 9 to 15 digits."""
    return digit_count(value).between(9, 15)


def is_ssn(value: Column) -> Column:
    """Check that the area, group and serial of a US Social Security number are all in assignable ranges."""
    return value.rlike("^(?!000|666|9)....(?!00)...(?!0000)")


def is_iban(value: Column) -> Column:
    """Validate the ISO 13616 mod-97 checksum.

    After moving the first four characters to the end and mapping letters to 10-35, the remainder must be 1.
    """
    rotated = F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4)))
    characters = F.regexp_extract_all(rotated, F.lit("[A-Z0-9]"), 0)
    numbers = F.transform(
        characters, lambda character: F.conv(character, 36, 10).cast("int")
    )
    return (
        F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, x: (acc * F.when(x > 9, 100).otherwise(10) + x) % 97,
        )
        == 1
    )


def always(value: Column) -> Column:
    """Accept any non-null value. Used for patterns that need no further validation."""
    return value.isNotNull()
