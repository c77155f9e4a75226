"""The restartable team-season ingest: stops, restarts and reruns give the same table."""

import datetime
import re
import tempfile

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from stackline.plans import team_seasons
from stackline.plans.ingest_state import RestartableSeasonIngest
from stackline.plans.requests import TEAM_SEASONS, known_files, match_inputs
from stackline.sources.lines import latest_deliveries
from stackline.sources.tables import read_table


def _rows(df):
    return sorted((r["file_path"], r["line_no"], r["season"], r["team_key"], r["points"]) for r in df.collect())


def test_restart_and_rerun_give_the_same_rows(spark, odd):
    whole = RestartableSeasonIngest(spark, odd, tempfile.mkdtemp(prefix="ingest-a-"))
    assert whole.run()
    assert not whole.run()
    expected = _rows(whole.current())

    state = tempfile.mkdtemp(prefix="ingest-b-")
    requests = read_table(spark, odd, "load_requests")
    cutoff = requests.agg(F.percentile_approx("requested_at", 0.5)).first()[0]
    early = RestartableSeasonIngest(spark, odd, state, requests=F.col("requested_at") < F.lit(cutoff))
    assert early.run()
    later = RestartableSeasonIngest(spark, odd, state)
    assert later.run()
    assert not later.run()
    assert _rows(later.current()) == expected


def test_ingest_holds_every_covered_file_once_with_the_latest_year(spark, odd):
    job = RestartableSeasonIngest(spark, odd, tempfile.mkdtemp(prefix="ingest-c-"))
    job.run()
    got = job.current()
    assert got.groupBy("file_path", "line_no").count().where("count > 1").count() == 0

    specs = [r[0] for r in read_table(spark, odd, "layout_specs").select("spec_path").collect()]
    valid = read_table(spark, odd, "load_requests").where(
        (F.col("output_path") == TEAM_SEASONS) & F.col("year").isNotNull() & F.col("spec_path").isin(specs)
    )
    matched = match_inputs(valid, known_files(spark, odd, ("season_lines",)))
    latest = {}
    for r in matched.collect():
        rank = (r["requested_at"], r["request_id"])
        if r["file_path"] not in latest or rank > latest[r["file_path"]][0]:
            latest[r["file_path"]] = (rank, r["year"])
    typed = team_seasons.team_seasons(spark, odd).collect()
    want = sorted((r["file_path"], r["line_no"], latest[r["file_path"]][1], r["team_key"], r["points"])
                  for r in typed if r["file_path"] in latest)
    assert _rows(got) == want


def _write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


LINES = "file_path string, file_mtime timestamp, line_no int, value string"
REQUESTS = "request_id long, requested_at timestamp, spec_path string, year int, input_path string, output_path string"


@pytest.fixture(scope="module")
def sample(spark, odd, tmp_path_factory):
    """A season file's path, two of its lines that load, and the spec that loads them."""
    job = RestartableSeasonIngest(spark, odd, str(tmp_path_factory.mktemp("sample")))
    job.run()
    path = job.current().groupBy("file_path").count().where("count > 1").orderBy("file_path").first()["file_path"]
    numbers = [r["line_no"] for r in job.current().where(F.col("file_path") == path).orderBy("line_no").limit(2).collect()]
    newest = latest_deliveries(read_table(spark, odd, "season_lines").where(F.col("file_path") == path))
    values = [r["value"] for r in newest.where(F.col("line_no").isin(numbers)).collect()]
    requests = read_table(spark, odd, "load_requests").where((F.col("output_path") == TEAM_SEASONS) & F.col("year").isNotNull())
    matched = match_inputs(requests, newest.select("file_path", F.lit("season_lines").alias("table_name")).distinct())
    return path, values, matched.orderBy(F.col("requested_at").desc()).first()["spec_path"]


@pytest.fixture
def small(spark, odd, sample, tmp_path):
    """A made-up folder: one season file with two good lines, and one request for it."""
    folder, (path, values, spec) = str(tmp_path), sample
    read_table(spark, odd, "layout_specs").write.parquet(f"{folder}/layout_specs.parquet")
    first = datetime.datetime(2020, 1, 1)
    _write(spark, folder, "season_lines", [(path, first, i, v) for i, v in enumerate(values)], LINES)
    _write(spark, folder, "load_requests", [(1, first, spec, 2001, path, TEAM_SEASONS)], REQUESTS)
    return folder, path, values, spec


@pytest.mark.parametrize("stop_before", ["loads", "files", "quarantine", "done", "commits"])
def test_a_run_stopped_at_any_write_leaves_no_row(spark, small, tmp_path, monkeypatch, stop_before):
    folder, path, _, _ = small
    job = RestartableSeasonIngest(spark, folder, str(tmp_path / "state"))
    write = DataFrameWriter.parquet

    def stopping(self, target, *args, **kwargs):
        if f"/state/{stop_before}" in target:
            raise RuntimeError("stopped by the test")
        return write(self, target, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        job.run()
    monkeypatch.setattr(DataFrameWriter, "parquet", write)
    # Before the restart a newer delivery arrives, of which no line is well formed.
    later = datetime.datetime(2021, 1, 1)
    spark.createDataFrame([(path, later, 0, "broken")], LINES).write.mode("append").parquet(f"{folder}/season_lines.parquet")
    assert job.run()
    assert job.current().count() == 0
    assert not job.run()


def test_requests_without_input_come_first(spark, small, tmp_path):
    folder, path, values, spec = small
    first = datetime.datetime(2020, 1, 1)
    _write(spark, folder, "load_requests", [(1, first, spec, 2001, "no/such-file.mpac", TEAM_SEASONS)], REQUESTS)
    job = RestartableSeasonIngest(spark, folder, str(tmp_path / "state"))
    assert job.run() and job.current().count() == 0
    spark.createDataFrame([(2, first, spec, 2001, path, TEAM_SEASONS)], REQUESTS).write.mode("append").parquet(f"{folder}/load_requests.parquet")
    assert job.run() and job.current().count() == len(values)
    assert not job.run()


def test_globs_match_as_plain_patterns_do(spark):
    # Made-up paths and patterns, with wildcards in directory and name.
    paths = ["a/x-2001-team.mpac", "a/x-y-2001-team.mpac", "b/x-2001-team.mpac", "b/x-2002-team.lgc", "a/c/x-2001.mpac", "x-2001.mpac", "/x-2001.mpac", "a/x"]
    patterns = [*paths, "*", "a/*", "*/x-2001-team.mpac", "*/*-2001-*.mpac", "a/*-team.mpac", "a/x*", "*/x", "*/c/*", "*.mpac", "a/*-200*-team.mpac", "/*", "b/*c", "a/x-*team.mpac"]
    files = spark.createDataFrame([(p, "t") for p in paths], "file_path string, table_name string")
    requests = spark.createDataFrame(list(enumerate(patterns)), "request_id int, input_path string")
    got = sorted((r["input_path"], r["file_path"]) for r in match_inputs(requests, files).collect())
    plain = lambda g: re.compile("[^/]*".join(map(re.escape, g.split("*"))))
    assert got == sorted((g, p) for g in patterns for p in paths if plain(g).fullmatch(p))
