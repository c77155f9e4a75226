"""Team-season files: decode, type, publish and audit.

Season files are ``<league>/<year>-season.mpac`` (or ``.lgc`` for the legacy
feed) with one stacked record per team.  The year exists only in the file
name and becomes the ``season`` parameter of the spec.  ``.mpac`` files are
read with ``specs/season.json`` and ``.lgc`` files with
``specs/season_legacy.json``; both give the same 32 columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stackline.functions.framing import OK, dialect_by_extension
from stackline.functions.values import parse_int
from stackline.operators.conform import conform
from stackline.operators.records import field, season_lines_of, well_formed, with_frame
from stackline.plans.warehouse import append_parquet, create_external_table, spark_ddl, stage_by, write_quarantine
from stackline.session import new_work_dir
from stackline.sources.specs import TableSpec, load_spec
from stackline.sources.tables import read_table

SPEC_BY_EXTENSION = {".mpac": "specs/season.json", ".lgc": "specs/season_legacy.json"}
MALFORMED = "malformed"


def season_specs(spark: SparkSession, folder: str) -> dict[str, TableSpec]:
    return {ext: load_spec(spark, folder, path) for ext, path in SPEC_BY_EXTENSION.items()}


def spec_output_columns(spec: TableSpec) -> list[str]:
    return [c.name for c in spec.columns]


def judged_team_seasons(lines: DataFrame, specs: dict[str, TableSpec], season=None) -> DataFrame:
    """Strictly conform every line with the spec of its file's extension.

    Returns ``file_path, line_no`` (plus ``file_mtime``), the spec's columns and
    ``reject``: ``malformed``, ``missing_id``, ``bad_number`` or NULL.
    ``season`` defaults to the year in the file name.
    """
    parts = []
    for ext, spec in specs.items():
        subset = lines.where(F.col("file_path").endswith(ext))
        framed = with_frame(subset, spec.dialect).withColumn("fields", F.col("frame.fields"))
        year = season if season is not None else F.col("season")
        judged = conform(
            framed,
            spec.columns,
            strict=True,
            params={"year": year},
            keep=[c for c in framed.columns if c not in ("fields", "value", "season")],
        )
        judged = judged.withColumn(
            "reject", F.when(F.col("frame.status") != OK, F.lit(MALFORMED)).otherwise(F.col("reject"))
        ).drop("frame")
        parts.append(judged)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def team_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted, typed team-season rows of the current deliveries, with ``file_path, line_no``."""
    specs = season_specs(spark, folder)
    lines = season_lines_of(read_table(spark, folder, "season_lines"))
    judged = judged_team_seasons(lines, specs)
    cols = spec_output_columns(specs[".mpac"])
    return judged.where(F.col("reject").isNull()).select("file_path", "line_no", *cols)


def stacked_dialect_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Decode every team-season line (all deliveries, repeats kept) with its spec's dialect."""
    specs = season_specs(spark, folder)
    lines = read_table(spark, folder, "season_lines")
    parts = [
        well_formed(lines.where(F.col("file_path").endswith(ext)), spec.dialect)
        for ext, spec in specs.items()
    ]
    out = parts[0].unionByName(parts[1])
    return out.select("file_path", "file_mtime", "line_no", "fields")


def required_fields(lines: DataFrame, specs: dict[str, TableSpec]) -> DataFrame:
    """Each spec's field ids as text in spec order (no trim, no cast), and ``missing_id``: the first one a record lacks."""
    out = None
    for ext, spec in specs.items():
        cols = [c for c in spec.columns if c.source_kind == "field_id"]
        decoded = well_formed(lines.where(F.col("file_path").endswith(ext)), spec.dialect)
        first_missing = F.lit(None).cast("string")
        for c in reversed(cols):
            first_missing = F.when(F.col("fields")[c.source].isNull(), F.lit(c.source)).otherwise(first_missing)
        projected = decoded.select(
            "file_path", "line_no", *[F.col("fields")[c.source].alias(c.name) for c in cols],
            first_missing.alias("missing_id"),
        )
        out = projected if out is None else out.unionByName(projected)
    return out


def project_required_fields(spark: SparkSession, folder: str, report: str | None = None) -> DataFrame:
    """The current records that hold every id of their spec, as text.

    The others are written to folder ``report`` (a fresh one by default) as ``file_path, line_no, missing_id``.
    """
    report = report or new_work_dir(spark, "missing_ids")
    lines = season_lines_of(read_table(spark, folder, "season_lines"))
    projected = required_fields(lines, season_specs(spark, folder)).checkpoint()
    missing = F.col("missing_id").isNotNull()
    write_quarantine(projected.where(missing).select("file_path", "line_no", "missing_id"), report)
    return projected.where(~missing).drop("missing_id")


def load_and_query_job(spark: SparkSession, folder: str) -> DataFrame:
    """Register the typed team seasons as the temporary view ``team_season`` and query it; nothing is written."""
    team_seasons(spark, folder).createOrReplaceTempView("team_season")
    return spark.sql("SELECT * FROM team_season")


SEASON_SUMMARY_SQL = """
SELECT season, COUNT(*) AS teams, SUM(points) AS points, SUM(goals) AS goals
FROM team_season
GROUP BY season
"""


def temp_view_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Per-season totals answered in SQL through the ``team_season`` view."""
    team_seasons(spark, folder).createOrReplaceTempView("team_season")
    return spark.sql(SEASON_SUMMARY_SQL).select(
        "season", "teams", F.col("points").cast("bigint").alias("points"), F.col("goals").cast("bigint").alias("goals")
    )


def season_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The current team-season lines a strict ingest must quarantine, with the reason."""
    specs = season_specs(spark, folder)
    lines = season_lines_of(read_table(spark, folder, "season_lines"))
    judged = judged_team_seasons(lines, specs)
    return judged.where(F.col("reject").isNotNull()).select("file_path", "line_no", F.col("reject").alias("reason"))


def team_points_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Team seasons whose points differ from two per win plus one per overtime loss."""
    lines = season_lines_of(read_table(spark, folder, "season_lines"))
    d = dialect_by_extension(F.col("file_path"))
    # Ids 2, 4, 5 and 10 in either dialect's width.
    wanted = [f"{n:0{w}d}" for n in (2, 4, 5, 10) for w in (2, 3)]
    decoded = well_formed(lines, d, ids=wanted)
    typed = decoded.select(
        "file_path", "line_no", "season",
        field(2, d).alias("team_name"),
        parse_int(field(4, d)).alias("points"),
        parse_int(field(5, d)).alias("wins"),
        parse_int(field(10, d)).alias("losses_ot"),
    ).where(F.col("team_name").isNotNull() & F.col("points").isNotNull() & F.col("wins").isNotNull()
            & F.col("losses_ot").isNotNull())
    # A sum that passes 32 bits differs from any points; the column cannot hold it and is NULL.
    expected = 2 * F.col("wins").cast("long") + F.col("losses_ot")
    return typed.where(F.col("points") != expected).withColumn("expected_points", expected.try_cast("int"))


def _batches_in_order(rows: DataFrame, column: str) -> list:
    """The distinct values of a small batching column, ascending."""
    return [r[0] for r in rows.select(column).distinct().orderBy(column).collect()]


def parquet_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append each season's rows to one Parquet folder, then rerun the latest season's append.

    Each batch is a separate append that adds files and never rewrites
    earlier ones, so the rerun duplicates that season's rows.
    """
    specs = season_specs(spark, folder)
    # Decode once into a season-partitioned staging table; each batch reads only its partition.
    columns = spec_output_columns(specs[".mpac"])
    staged = stage_by(spark, team_seasons(spark, folder).drop("file_path", "line_no"), "season",
                      new_work_dir(spark, "team_seasons_staged"))
    rows = staged.select(*columns)
    out = new_work_dir(spark, "team_seasons_append")
    seasons = _batches_in_order(rows, "season")
    for s in seasons + seasons[-1:]:
        append_parquet(rows.where(F.col("season") == s), out)
    return spark.read.schema(spark_ddl(specs[".mpac"])).parquet(out)


def external_parquet_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the team seasons as Parquet, declare an external table over the folder from the spec, read it back."""
    specs = season_specs(spark, folder)
    rows = team_seasons(spark, folder).drop("file_path", "line_no")
    out = new_work_dir(spark, "team_seasons_table")
    append_parquet(rows, out)
    name = "team_seasons_" + out.rsplit("-", 1)[-1]
    create_external_table(spark, name, specs[".mpac"], out)
    return spark.table(name)


def season_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Teams of each league and season ranked by points, then wins (ties share a rank)."""
    rows = team_seasons(spark, folder).withColumn("league", F.regexp_extract("file_path", r"^([^/]*)/", 1))
    order = Window.partitionBy("league", "season").orderBy(F.col("points").desc(), F.col("wins").desc())
    return rows.select(
        "league", "season", "team_name", "points", "wins", "losses_ot", F.rank().over(order).alias("standing")
    )
