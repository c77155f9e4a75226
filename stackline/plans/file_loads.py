"""Loading raw files with a spec, parameters and folders given at each run."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stackline.functions.values import parse_as, spark_type
from stackline.operators.conform import enforce_not_null, source_text
from stackline.plans.generic import load_with_spec
from stackline.plans.sections import current_sections
from stackline.plans.warehouse import append_parquet, write_quarantine
from stackline.session import small_files_together
from stackline.sources.specs import TableSpec, read_spec, spec_text


def load_files(
    spark: SparkSession,
    spec: TableSpec | str | dict | list,
    input_path: str,
    output: str,
    params: dict[str, object] | None = None,
    *,
    header: str | None = None,
    quarantine: str | None = None,
    fail_on_null: bool = False,
) -> None:
    """Append the typed records of all files under ``input_path`` (a file, folder or glob) to the Parquet folder ``output``.

    ``spec`` is a JSON file, JSON text, parsed JSON or a spec read before; ``params`` gives the values of its parameters.  Lines equal to
    ``header`` are skipped.  A missing id or an empty number is NULL in a nullable column.  In any other column it
    rejects the line, or, with ``fail_on_null``, stops the load, as an empty text then does too.  Rejected lines go to
    the folder ``quarantine``, if there is one, with the reason.
    """
    table = read_spec(spark, spec)
    lines = spark.read.text(input_path, lineSep="\n").select(F.col("_metadata.file_path").alias("file_path"), "value")
    if header is not None:
        lines = lines.where(F.col("value") != header)
    values = {name: F.lit(value) for name, value in (params or {}).items()}
    judged = load_with_spec(lines, table, params=values, strict=not fail_on_null, optional=True)
    accepted = judged.where(F.col("reject").isNull()).drop("file_path", "reject", "reject_detail")
    with small_files_together(spark):
        append_parquet(enforce_not_null(accepted, table.columns) if fail_on_null else accepted, output)
        if quarantine:
            write_quarantine(judged.where(F.col("reject").isNotNull()).select("file_path", "reject"), quarantine)


def repeated_keys(decoded: DataFrame, spec: TableSpec, params: dict[str, Column]) -> DataFrame:
    """Every key (the spec's key columns, typed) that more than one decoded record has, and how many; incomplete keys don't count."""
    columns = {c.name: c for c in spec.columns}
    keys = [columns[name] for name in spec.keys()]
    typed = decoded.select(*[parse_as(source_text(c, params), c.data_type).cast(spark_type(c.data_type)).alias(c.name) for c in keys])
    return typed.dropna().groupBy(*spec.keys()).agg(F.count("*").alias("records")).where("records > 1")


def spec_key_check(spark: SparkSession, folder: str, keys: tuple[str, ...] = ("season", "player_link")) -> DataFrame:
    """Goalie seasons whose key is not unique, the key columns being added to the goalies' spec as its ``keyfields``."""
    spec = read_spec(spark, json.loads(spec_text(spark, folder, "specs/all_goalies.json")) | {"keyfields": list(keys)})
    ids = [c.source for c in spec.columns if c.name in keys and c.source_kind == "field_id"]
    return repeated_keys(current_sections(spark, folder, ["all_goalies"], ids=ids), spec, {"year": F.col("season")})
