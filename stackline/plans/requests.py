"""The ingest request log: validation, matching inputs, and replaying the requested runs.

Each ``load_requests`` row is one run request, like a job's command line:
``spec_path``, the ``year`` parameter, an ``input_path`` (a file or a glob
whose ``*`` matches any characters except ``/``) and an ``output_path``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stackline.functions.framing import MPAC, OK, Dialect, DialectColumns
from stackline.functions.paths import directory_of, glob_directory, glob_regex, slash_count
from stackline.functions.values import spark_type
from stackline.operators.conform import conform
from stackline.operators.records import well_formed, with_frame
from stackline.plans.warehouse import append_parquet, write_quarantine
from stackline.session import new_work_dir
from stackline.sources.lines import latest_deliveries
from stackline.sources.specs import TableSpec, load_spec, spec_parsers
from stackline.sources.tables import read_table

SEASON_SPEC = "specs/season.json"
TEAM_SEASONS = "warehouse/team_seasons"
STACKED_TABLES = ("season_lines", "section_lines")


def known_files(spark: SparkSession, folder: str, tables=STACKED_TABLES) -> DataFrame:
    """Distinct ``file_path`` of the given line tables, with ``table_name``."""
    parts = [read_table(spark, folder, t).select("file_path").distinct().withColumn("table_name", F.lit(t))
             for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def match_inputs(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Pairs of request and file whose path its ``input_path`` matches exactly or as a glob.

    An exact path is joined as such.  A glob is joined on its number of slashes (``*`` never matches one), its
    directory when that holds no wildcard, and its literal ending from a dash or slash on, such as
    ``-2004-team.mpac``.  So a pattern is only tried on files that share all this with it.
    """
    cols = requests.columns + ["file_path", "table_name"]
    path, pattern = F.col("file_path"), F.col("input_path")
    exact = requests.where(~F.contains(pattern, F.lit("*"))).join(files, pattern == path)

    parts = F.split(path, "(?=[-/])")
    ending = lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "")
    endings = F.array_union(F.array(F.lit("")), F.transform(F.sequence(F.lit(1), F.size(parts)), ending))
    held = files.select(*files.columns, directory_of(path).alias("_dir"), slash_count(path).alias("_slashes"), F.explode(endings).alias("_ending"))
    globs = requests.where(F.contains(pattern, F.lit("*"))).select(
        *requests.columns,
        glob_regex(pattern).alias("_rx"),
        glob_directory(pattern).alias("_dir"),
        slash_count(pattern).alias("_slashes"),
        F.regexp_extract(F.regexp_extract(pattern, r"[^*]*$", 0), r"(?s)[-/].*$", 0).alias("_ending"),
    )
    in_dir = globs.where("_dir is not null").join(held, ["_dir", "_slashes", "_ending"])
    anywhere = globs.where("_dir is null").drop("_dir").join(held.drop("_dir"), ["_slashes", "_ending"])
    tried = in_dir.select(*cols, "_rx").unionByName(anywhere.select(*cols, "_rx"))
    return exact.select(*cols).unionByName(tried.where(F.regexp_like("file_path", "_rx")).select(*cols))


def load_request_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Every request's status (unknown_spec, missing_year, no_input, year_mismatch or ok) and whether it repeats an earlier one."""
    requests = read_table(spark, folder, "load_requests")
    specs = read_table(spark, folder, "layout_specs").select("spec_path", F.lit(True).alias("_known"))
    hits = match_inputs(requests.select("request_id", "input_path"), known_files(spark, folder))
    has_input = hits.select("request_id").distinct().withColumn("_matched", F.lit(True))
    path_year = F.regexp_extract(F.regexp_extract(F.col("input_path"), r"[^/]*$", 0), r"[0-9]{4}", 0)
    checked = requests.join(specs, "spec_path", "left").join(has_input, "request_id", "left")
    status = (
        F.when(F.col("_known").isNull(), F.lit("unknown_spec"))
        .when(F.col("year").isNull(), F.lit("missing_year"))
        .when(F.col("_matched").isNull(), F.lit("no_input"))
        .when((path_year != "") & (path_year.cast("int") != F.col("year")), F.lit("year_mismatch"))
        .otherwise(F.lit("ok"))
    )
    same = Window.partitionBy("spec_path", "year", "input_path", "output_path").orderBy("requested_at", "request_id")
    return checked.select("request_id", status.alias("status"), (F.row_number().over(same) > 1).alias("is_repeat"))


def requested_lines(spark: SparkSession, folder: str, requests: DataFrame, tables=STACKED_TABLES) -> DataFrame:
    """Each request joined with the newest-delivery lines of every file it matches."""
    matched = match_inputs(requests, known_files(spark, folder, tables))
    lines = None
    for t in tables:
        # Files that no request asks for are left out before lines are compared for repeats.
        wanted = matched.where(F.col("table_name") == t).select("file_path").distinct()
        part = latest_deliveries(read_table(spark, folder, t).join(wanted, "file_path", "left_semi")).withColumn("table_name", F.lit(t))
        lines = part if lines is None else lines.unionByName(part)
    return matched.join(lines, ["table_name", "file_path"])


def _with_dialect(df: DataFrame, parsers: DataFrame) -> DataFrame:
    return df.join(parsers, "spec_path")


def format_dispatch_load(spark: SparkSession, folder: str) -> DataFrame:
    """Every requested input loaded in the format its spec names: stacked field maps or raw lines."""
    requests = read_table(spark, folder, "load_requests")
    parsers = spec_parsers(read_table(spark, folder, "layout_specs"))
    lines = _with_dialect(requested_lines(spark, folder, requests), parsers)
    d = DialectColumns(F.col("id_width"), F.col("length_width"), F.col("start"), F.col("end"))
    stacked = with_frame(lines.where(F.col("format") == "stacked"), d)
    stacked = stacked.where(F.col("frame.status") == OK).select(
        "request_id", "file_path", "line_no", "format", F.col("frame.fields").alias("fields"),
        F.lit(None).cast("string").alias("value"),
    )
    raw = lines.where(F.col("format") == "raw").select(
        "request_id", "file_path", "line_no", "format", F.lit(None).cast("map<string,string>").alias("fields"), "value"
    )
    return stacked.unionByName(raw)


def spec_dialect(spec: TableSpec) -> Dialect:
    """A stacked spec's dialect; a flat spec by id has no parser and reads the default dialect."""
    return spec.dialect or MPAC


def _valid_runs(spark: SparkSession, folder: str, output_path: str | None, param: str | None) -> tuple[DataFrame, list[TableSpec]]:
    """Requests with a known spec and a year (declaring ``param`` when given), and those specs.

    Without any such request the spec is that of team seasons, so that what is loaded has its columns and no row.
    """
    requests = read_table(spark, folder, "load_requests").where(F.col("year").isNotNull())
    if output_path:
        requests = requests.where(F.col("output_path") == output_path)
    known = [r[0] for r in read_table(spark, folder, "layout_specs").select("spec_path").collect()]
    wanted = sorted({r[0] for r in requests.select("spec_path").distinct().collect()} & set(known))
    specs = [load_spec(spark, folder, p) for p in wanted]
    if param:
        specs = [s for s in specs if param in s.params()]
    requests = requests.where(F.col("spec_path").isin([s.spec_path for s in specs] or [""]))
    return requests, specs or [load_spec(spark, folder, SEASON_SPEC)]


def param_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's ``year`` stamped as ``season`` on every decoded season line it loads."""
    requests, specs = _valid_runs(spark, folder, None, "year")
    parts = []
    for spec in specs:
        runs = requests.where(F.col("spec_path") == spec.spec_path)
        dialect = spec_dialect(spec)
        lines = requested_lines(spark, folder, runs, tables=("season_lines",))
        decoded = well_formed(lines, dialect)
        parts.append(decoded.select(
            "request_id", "file_path", "line_no", F.col("year").cast("int").alias("season"),
            F.col("fields")[dialect.field_id(1)].alias("team_key"),
            F.col("fields")[dialect.field_id(2)].alias("team_name"),
        ))
    return _union(parts, "request_id bigint, file_path string, line_no int, season int, team_key string, team_name string", spark)


def _union(parts: list[DataFrame], empty_schema: str, spark: SparkSession) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], empty_schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def judged_runs(spark: SparkSession, folder: str, runs: DataFrame, specs: list[TableSpec]) -> list[DataFrame]:
    """Per spec, its runs' lines strictly conformed with the spec and the run's year; ``reject`` says why a line is refused."""
    parts = []
    for spec in specs:
        mine = runs.where(F.col("spec_path") == spec.spec_path)
        lines = requested_lines(spark, folder, mine, tables=("season_lines",))
        framed = with_frame(lines, spec_dialect(spec)).withColumn("fields", F.col("frame.fields"))
        keep = ["request_id", "requested_at", "file_path", "file_mtime", "line_no", "frame"]
        judged = conform(framed, spec.columns, strict=True, params={"year": F.col("year")}, keep=keep)
        judged = judged.withColumn(
            "reject", F.when(F.col("frame.status") != OK, F.lit("malformed")).otherwise(F.col("reject"))
        ).drop("frame")
        parts.append(judged)
    return parts


def season_ingest_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Replay the team-season requests: append every valid run's accepted rows to the warehouse.

    Requests are checked first (known spec, a year); all valid runs are then
    decoded in one distributed job and appended with their ``request_id``, so
    a repeated request appends its rows again, as a rerun does.  Refused lines
    go to a quarantine folder with the reason, and an external table is
    declared over the warehouse folder from the spec.
    """
    out = out or new_work_dir(spark, "season_ingest")
    table, quarantine = os.path.join(out, TEAM_SEASONS), os.path.join(out, "quarantine")
    runs, specs = _valid_runs(spark, folder, TEAM_SEASONS, None)
    columns = [c.name for c in specs[0].columns]
    parts = judged_runs(spark, folder, runs, specs)
    judged = parts[0]
    for p in parts[1:]:
        judged = judged.unionByName(p)
    # Decode and judge every run once; the append and the quarantine then read the checkpoint.
    judged = judged.checkpoint()
    append_parquet(judged.where(F.col("reject").isNull()).select("request_id", "file_path", "line_no", *columns), table)
    write_quarantine(judged.where(F.col("reject").isNotNull()).select(
        "request_id", "file_path", "line_no", "reject", "reject_detail"), quarantine)
    name = "team_seasons_" + out.rsplit("-", 1)[-1].replace("/", "_")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS `{name}` (request_id BIGINT, file_path STRING, line_no INT, "
        + ", ".join(f"`{c.name}` {_sql_type(c.data_type)}" for c in specs[0].columns)
        + f") USING PARQUET LOCATION '{table}'"
    )
    return spark.table(name)


def _sql_type(dt: str) -> str:
    return spark_type(dt).upper()


def season_ingest_rerun_safe(spark: SparkSession, folder: str) -> DataFrame:
    """The restartable ingest, run twice over the same log: the second run adds nothing."""
    # Imported here: the restartable ingest builds on this module's request matching.
    from stackline.plans.ingest_state import RestartableSeasonIngest

    job = RestartableSeasonIngest(spark, folder, new_work_dir(spark, "season_ingest_state"))
    job.run()
    job.run()
    return job.current()
