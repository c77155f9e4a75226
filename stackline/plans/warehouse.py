"""Publishing tables: Parquet appends, external tables generated from a spec, quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stackline.functions.values import spark_type
from stackline.session import files_open_together
from stackline.sources.specs import TableSpec


def spark_ddl(spec: TableSpec, section: str = "") -> str:
    """Column list ``name type, ...`` of a spec, in spec order."""
    return ", ".join(f"`{c.name}` {spark_type(c.data_type).upper()}" for c in spec.columns if c.section == section)


def rebalanced(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Let AQE size the write tasks: small ones are merged and a skewed partition value is split.

    Without it every task writes a file into every partition value it holds
    (tasks x values small files); a plain ``repartition`` on the partition
    column would instead put a hot value into one task.
    """
    return df.hint("rebalance", *(columns or []))


def stage_by(spark: SparkSession, df: DataFrame, column: str, path: str, values: int | None = None) -> DataFrame:
    """Write ``df`` once under ``path`` partitioned by ``column`` and read it back.

    Later per-value slices of the result read only their own partition, and
    the written table cuts the lineage of whatever produced ``df``.

    Rows that come from a join or grouping need no further shuffle where ``column`` has a handful of ``values``,
    however many rows there are: each task then writes a file for each value, all of them open at once.
    """
    if values is None:
        rebalanced(df, [column]).write.mode("overwrite").partitionBy(column).parquet(path)
    else:
        with files_open_together(spark, values):
            df.write.mode("overwrite").partitionBy(column).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def append_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append ``df`` to the Parquet folder ``path`` (new files only; earlier files stay)."""
    writer = rebalanced(df, partition_by).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def create_external_table(spark: SparkSession, name: str, spec: TableSpec, location: str) -> None:
    """Declare an unmanaged Parquet table over an existing folder, columns taken from the spec."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{name}` ({spark_ddl(spec)}) USING PARQUET LOCATION '{location}'")


def write_quarantine(rejects: DataFrame, path: str) -> None:
    """Append rejected lines with their reason to a quarantine folder."""
    rebalanced(rejects).write.mode("append").parquet(path)
