"""Reading the input tables of a data set folder (one Parquet table per name)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

LINE_TABLES = ("season_lines", "section_lines", "call_lines", "verse_lines")


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` of ``folder``; Spark prunes columns and pushes filters to the scan."""
    return spark.read.parquet(table_path(folder, name))
