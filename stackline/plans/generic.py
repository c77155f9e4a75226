"""Loading any data set with a spec chosen at run time.

:func:`load_with_spec` picks the record format and the column sources from
the spec itself:

* a stacked spec decodes lines with its own dialect;
* a flat spec by id has no parser and decodes lines with the default dialect;
* a flat spec by position splits comma-separated lines (double-quote quoting);
* a section map decodes lines and names the ids of one section;
* any other parser type loads each line unchanged into the spec's one column.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stackline.functions.delimited import split_fields
from stackline.functions.framing import MPAC, OK
from stackline.functions.paths import call_file_parts, season_file_parts, section_file_parts
from stackline.operators.conform import conform
from stackline.operators.records import with_frame
from stackline.plans.warehouse import stage_by
from stackline.session import new_work_dir
from stackline.sources.lines import latest_deliveries
from stackline.sources.specs import TableSpec, load_spec
from stackline.sources.tables import read_table


def spec_shape(spec: TableSpec) -> str:
    kinds = {c.source_kind for c in spec.columns}
    if any(c.section for c in spec.columns):
        return "section_map"
    if spec.format == "stacked":
        return "stacked"
    if "pos" in kinds:
        return "positional"
    if "field_id" in kinds:
        return "flat_by_id"
    return "raw"


def load_with_spec(
    lines: DataFrame,
    spec: TableSpec,
    *,
    params: dict[str, Column] | None = None,
    section: str | None = None,
    strict: bool = False,
    optional: bool = False,
    header: bool = False,
) -> DataFrame:
    """Typed rows of ``lines`` under ``spec``, with ``reject``.

    ``lines`` has ``value``, and ``file_path`` and ``line_no`` where they are known; ``header`` skips each file's line 1.
    Lines that are decoded already have ``frame`` in place of ``value``.
    ``strict`` and ``optional`` are those of :func:`conform`.
    """
    keep = [c for c in ("file_path", "line_no") if c in lines.columns]
    shape = spec_shape(spec)
    if shape == "raw":
        name = spec.columns[0].name if spec.columns else "value"
        return lines.select(*keep, F.col("value").alias(name), F.lit(None).cast("string").alias("reject"))
    if shape == "positional":
        if header:
            lines = lines.where(F.col("line_no") > 1)
        split = lines.select(*keep, *_param_inputs(lines), split_fields(F.col("value")).alias("values"))
        return conform(split, spec.columns, strict=strict, optional=optional, params=params, values="values", keep=keep)
    columns = spec.section(section or "") if shape == "section_map" else spec.columns
    framed = lines if "frame" in lines.columns else with_frame(lines, spec.dialect or MPAC)
    framed = framed.withColumn("fields", F.col("frame.fields"))
    judged = conform(framed, columns, strict=strict, optional=optional, params=params, keep=keep + ["frame"])
    return judged.withColumn(
        "reject", F.when(F.col("frame.status") != OK, F.lit("malformed")).otherwise(F.col("reject"))
    ).drop("frame")


def _param_inputs(lines: DataFrame) -> list[str]:
    return [c for c in lines.columns if c not in ("file_path", "line_no", "value", "file_mtime")]


def described_inputs(spark: SparkSession, folder: str) -> Iterator[tuple[TableSpec, str, DataFrame]]:
    """Each spec of ``layout_specs`` with each input that it describes: the spec, the input's name and its judged rows.

    A section map describes its sections, and a spec by id that is named after a section describes that one and its
    playoffs.  Other specs by id describe the season files of their dialect, specs by position the calls, the rest verse.
    """
    year = {"season_lines": season_file_parts(F.col("file_path"))["season"], "section_lines": section_file_parts(F.col("file_path"))["season"]}

    def decoded(table: str, part: Column) -> DataFrame:
        """The newest deliveries of a table, decoded once; whoever asks for one part reads only that."""
        lines = with_frame(latest_deliveries(read_table(spark, folder, table)))
        lines = lines.select("file_path", "line_no", "frame", year[table].alias("year"), F.coalesce(part, F.lit("")).alias("part"))
        return stage_by(spark, lines, "part", new_work_dir(spark, f"decoded_{table}"))

    sections = decoded("section_lines", section_file_parts(F.col("file_path"))["section"])
    seasons = decoded("season_lines", F.regexp_extract("file_path", r"\.[^./]*$", 0))
    place = call_file_parts(F.col("file_path"))
    paths = read_table(spark, folder, "layout_specs").select("spec_path").distinct().orderBy("spec_path").collect()
    specs = [load_spec(spark, folder, r["spec_path"]) for r in paths]
    known = {c.section for spec in specs for c in spec.columns if c.section}
    for spec in specs:
        shape, name = spec_shape(spec), table_name(spec)
        own = sorted({c.section for c in spec.columns} if shape == "section_map" else known & {name, f"{name}_playoffs"})
        if shape == "raw":
            yield spec, "verse_lines", load_with_spec(read_table(spark, folder, "verse_lines"), spec)
        elif shape == "positional":
            params = {"county": place["county"], "state": place["state"]}
            calls = read_table(spark, folder, "call_lines").select("*", *[c.alias(k) for k, c in params.items()])
            yield spec, "call_lines", load_with_spec(calls, spec, params={k: F.col(k) for k in params}, header=True)
        elif own:
            for section in own:
                part = sections.where(F.col("part") == section)
                yield spec, f"section_lines {section}", load_with_spec(part, spec, params={"year": F.col("year")}, section=section)
        else:
            ext = ".mpac" if spec.dialect in (None, MPAC) else ".lgc"
            part = seasons.where(F.col("part") == ext)
            yield spec, f"season_lines *{ext}", load_with_spec(part, spec, params={"year": F.col("year")}, strict=True)


def table_name(spec: TableSpec) -> str:
    """A spec's file name without its ending."""
    return spec.spec_path.rsplit("/", 1)[-1].removesuffix(".json")


def typed_table_path(out: str, spec: TableSpec, source: str) -> str:
    """Where :func:`generic_spec_ingest` writes the rows of one input under one spec."""
    return f"{out}/{table_name(spec)}/{source.split()[-1].lstrip('*.')}"


def generic_spec_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load every line table with each spec that describes it; one summary row per (spec, input).

    Each pair gets a Parquet table of its own below ``out`` (a fresh folder by default), with the spec's columns and types
    beside ``file_path`` and ``line_no``.  Its partition ``refused=true`` holds the refused lines, and ``reject`` the reason.
    """
    out = out or new_work_dir(spark, "typed_tables")
    result = None
    for spec, source, judged in described_inputs(spark, folder):
        rows, path = judged.withColumn("refused", F.col("reject").isNotNull()), typed_table_path(out, spec, source)
        # Two partition values give each task two files at most, so the rows need no shuffle first.
        rows.write.partitionBy("refused").parquet(path)
        counts = spark.read.schema(rows.schema).parquet(path).agg(
            F.count_if(~F.col("refused")).alias("rows_loaded"), F.count_if("refused").alias("rows_rejected")
        ).select(F.lit(spec.spec_path).alias("spec_path"), F.lit(source).alias("input"), "rows_loaded", "rows_rejected")
        result = counts if result is None else result.unionByName(counts)
    return result
