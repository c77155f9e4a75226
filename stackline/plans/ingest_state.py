"""A restartable, idempotent team-season ingest driven by the request log.

State lives in a folder shared by the cluster, as tables to which every run adds in one commit
(see ``sources.committed``):

* ``loads`` - accepted rows;
* ``files`` - every file that the run (re)loaded, with that delivery's ``file_mtime``
  (a file whose new load accepts no line still replaces its old rows);
* ``done`` - the ids of the requests that it applied;
* ``quarantine`` - refused lines with the reason.

A run works out which files need (re)loading: files matched by requests not yet done, and loaded
files whose newest delivery is newer than the loaded one.  A run stopped at any point has changed
nothing, so restarting or rerunning never loses, keeps or duplicates rows wrongly.  Nothing is ever
rewritten: the current table keeps, per file, the rows of its newest
load (merge on read).  Each file is loaded from its newest
delivery with the latest valid request that matches it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stackline.functions.framing import OK
from stackline.operators.conform import conform
from stackline.operators.records import with_frame
from stackline.plans.requests import SEASON_SPEC, TEAM_SEASONS, _valid_runs, known_files, match_inputs, spec_dialect
from stackline.plans.warehouse import spark_ddl
from stackline.sources.committed import CommittedTables
from stackline.sources.lines import distinct_lines
from stackline.sources.specs import load_spec
from stackline.sources.tables import read_table


class RestartableSeasonIngest:
    def __init__(self, spark: SparkSession, folder: str, state: str, requests: Column | None = None):
        """``requests`` optionally restricts the log (for example, to what had arrived by some time)."""
        self.spark, self.folder = spark, folder
        self.state = CommittedTables(spark, state)
        self.requests = requests

    def _loaded_files(self) -> DataFrame | None:
        """Per file: the newest version that loaded it, and that load's delivery time."""
        files = self.state.read("files")
        if files is None:
            return None
        newest = F.max(F.struct("version", "file_mtime")).alias("load")
        return files.groupBy("file_path").agg(newest).select("file_path", "load.version", "load.file_mtime")

    def current(self) -> DataFrame:
        """The committed table: each file's rows from its newest load."""
        loads, files = self.state.read("loads"), self._loaded_files()
        if loads is None or files is None:
            spec = load_spec(self.spark, self.folder, SEASON_SPEC)
            return self.spark.createDataFrame([], f"file_path string, line_no int, {spark_ddl(spec)}")
        latest = files.select("file_path", "version")
        return loads.join(latest, ["file_path", "version"], "left_semi").drop("version", "file_mtime", "request_id")

    def run(self) -> bool:
        """Apply pending requests and newer deliveries; return whether anything was committed."""
        spark, folder = self.spark, self.folder
        runs, specs = _valid_runs(spark, folder, TEAM_SEASONS, None)
        if self.requests is not None:
            runs = runs.where(self.requests)
        columns = [c.name for c in specs[0].columns]
        done, loaded = self.state.read("done"), self._loaded_files()
        pending = runs if done is None else runs.join(done, "request_id", "left_anti")
        files = known_files(spark, folder, ("season_lines",))
        lines = read_table(spark, folder, "season_lines")
        newest = lines.groupBy("file_path").agg(F.max("file_mtime").alias("file_mtime"))
        touched = match_inputs(pending, files).select("file_path")
        if loaded is not None:
            before = loaded.select("file_path", F.col("file_mtime").alias("loaded"))
            touched = touched.unionByName(newest.join(before, "file_path").where("file_mtime > loaded").select("file_path"))
        touched = newest.join(touched.distinct(), "file_path", "left_semi").checkpoint()
        if touched.isEmpty() and pending.isEmpty():
            return False
        # The latest valid request matching each touched file decides its spec and season.
        latest_first = Window.partitionBy("file_path").orderBy(F.col("requested_at").desc(), F.col("request_id").desc())
        assigned = (
            match_inputs(runs, files)
            .join(touched, "file_path", "left_semi")
            .withColumn("_r", F.row_number().over(latest_first))
            .where(F.col("_r") == 1)
            .select("file_path", "request_id", "spec_path", "year")
        )
        # Only the lines that are loaded now are compared for repeats.
        current = distinct_lines(lines.join(touched, ["file_path", "file_mtime"], "left_semi"))
        judged = []
        for spec in specs:
            mine = assigned.where(F.col("spec_path") == spec.spec_path)
            framed = with_frame(mine.join(current, "file_path"), spec_dialect(spec)).withColumn("fields", F.col("frame.fields"))
            keep = ["file_path", "line_no", "file_mtime", "request_id", "frame"]
            part = conform(framed, spec.columns, strict=True, params={"year": F.col("year")}, keep=keep)
            malformed = F.when(F.col("frame.status") != OK, F.lit("malformed"))
            judged.append(part.withColumn("reject", F.coalesce(malformed, "reject")).drop("frame"))
        lines = reduce(DataFrame.unionByName, judged).checkpoint()
        self.state.commit({
            "loads": lines.where("reject is null").select("file_path", "line_no", "file_mtime", "request_id", *columns),
            "files": touched,
            "quarantine": lines.where("reject is not null").select("file_path", "line_no", "reject", "reject_detail"),
            "done": pending.select("request_id"),
        })
        return True
