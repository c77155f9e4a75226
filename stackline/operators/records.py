"""Selecting the lines that count, and decoding them into field maps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stackline.functions.framing import OK, Dialect, DialectColumns, decode, dialect_by_extension, padded_id
from stackline.functions.paths import season_file_parts, section_file_parts
from stackline.sources.lines import latest_deliveries


def with_frame(
    lines: DataFrame, dialect: Dialect | DialectColumns | None = None, ids: list[str] | None = None
) -> DataFrame:
    """Add ``frame`` = ``struct<status, fields>``; the dialect defaults to the file extension's.

    The decoded struct leaves through a one-row generator.  Without it the
    optimizer would copy a later filter on ``frame`` below the delivery
    selection and decode every line twice.
    """
    if dialect is None:
        dialect = dialect_by_extension(F.col("file_path"))
    return lines.select("*", F.explode(F.array(decode(F.col("value"), dialect, ids))).alias("frame"))


def well_formed(
    lines: DataFrame, dialect: Dialect | DialectColumns | None = None, ids: list[str] | None = None
) -> DataFrame:
    """Decoded lines whose framing is sound, with their ``fields`` map (only ``ids``, when given)."""
    framed = with_frame(lines, dialect, ids)
    return framed.where(F.col("frame.status") == OK).withColumn("fields", F.col("frame.fields")).drop("frame")


def field(number: int, dialect: Dialect | DialectColumns | None = None) -> Column:
    """Text of field id ``number`` (padded to the dialect's id width), NULL when absent."""
    if dialect is None:
        dialect = dialect_by_extension(F.col("file_path"))
    return F.col("fields")[padded_id(number, dialect)]


def section_lines_of(lines: DataFrame, sections: list[str] | None, current: bool = True) -> DataFrame:
    """Lines of the given sections (all when None) with ``league, team, season, section``.

    The section filter is on the file name, so it runs before the delivery
    selection and reaches the Parquet scan.
    """
    if sections:
        cond = None
        for s in sections:
            c = F.col("file_path").endswith(f"-{s}.mpac") | F.col("file_path").endswith(f"-{s}.lgc")
            cond = c if cond is None else cond | c
        lines = lines.where(cond)
    if current:
        lines = latest_deliveries(lines)
    parts = section_file_parts(F.col("file_path"))
    out = lines.select("*", *[v.alias(k) for k, v in parts.items()])
    if sections:
        out = out.where(F.col("section").isin(*sections))
    return out


def season_lines_of(lines: DataFrame, current: bool = True) -> DataFrame:
    """Team-season lines with ``league`` and ``season`` from the file name."""
    if current:
        lines = latest_deliveries(lines)
    parts = season_file_parts(F.col("file_path"))
    return lines.select("*", *[v.alias(k) for k, v in parts.items()])
