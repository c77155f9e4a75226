"""Typed parsing of text values.

Numbers follow a strict grammar, checked with a regular expression before the
cast so that Spark's more lenient casts (``'1f'`` to ``1.0``, ``' 5'`` to ``5``)
cannot let bad input through:

* int: an optional sign and ASCII digits, within 32 bits;
* float / double: an optional sign, optional digits, an optional point and
  digits (``.915`` is 0.915), so ``1.`` and ``1e5`` are not numbers.

A parse returns NULL for text that is NULL, empty or malformed;
:func:`is_bad` tells a malformed value apart from a missing one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ``\z`` is the very end; ``$`` would also match before a final line break and let ``5\r`` through.
INT_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?[0-9]*\.?[0-9]+\z"
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"

NUMERIC_TYPES = ("int", "float", "double")
KNOWN_TYPES = ("int", "float", "double", "string", "timestamp")


def blank_to_null(text: Column) -> Column:
    """Empty text becomes NULL; everything else is kept unchanged."""
    return F.when(text != "", text)


def parse_int(text: Column) -> Column:
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))


def parse_long(text: Column) -> Column:
    """As :func:`parse_int`, within 64 bits."""
    return F.when(text.rlike(INT_PATTERN), text.try_cast("bigint"))


def parse_float(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("float"))


def parse_double(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_timestamp(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` to ``timestamp_ntz``; invalid dates give NULL."""

    def part(start: int, length: int) -> Column:
        return text.substr(start, length).cast("int")

    return F.when(
        text.rlike(TIME_PATTERN),
        F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)),
    )


def parse_as(text: Column, data_type: str) -> Column:
    """Parse ``text`` as one of the spec types; unknown types stay strings."""
    if data_type == "int":
        return parse_int(text)
    if data_type == "float":
        return parse_float(text)
    if data_type == "double":
        return parse_double(text)
    if data_type == "timestamp":
        return parse_timestamp(text)
    return text


def spark_type(data_type: str) -> str:
    return {"int": "int", "float": "float", "double": "double", "timestamp": "timestamp_ntz"}.get(
        data_type, "string"
    )


def is_bad(text: Column, data_type: str) -> Column:
    """True when ``text`` is present and non-empty but does not parse as ``data_type``."""
    if data_type not in NUMERIC_TYPES and data_type != "timestamp":
        return F.lit(False)
    return F.coalesce((text != "") & parse_as(text, data_type).isNull(), F.lit(False))
