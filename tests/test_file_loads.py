"""Loading raw files with a spec given at run time.  All records and specs here are made up."""

import json

import pytest

from stackline.plans.file_loads import load_files
from stackline.sources.specs import read_spec

STACKED = {
    "parser": {"type": "StackedFieldSpecification", "field_id_size": 3, "field_length_size": 4,
               "record_start_char": "{", "record_end_char": "}"},
    "keyfields": ["season", "name"],
    "fields": [
        {"name": "season", "dt": "int", "nullable": "False", "parsing": {"param": "year"}},
        {"name": "name", "dt": "string", "nullable": "False", "parsing": {"field_id": "001"}},
        {"name": "goals", "dt": "int", "nullable": "False", "parsing": {"field_id": "002"}},
        {"name": "pct", "dt": "float", "nullable": "True", "parsing": {"field_id": "003"}},
    ],
}


def _record(**fields):
    return "{" + "".join(f"{k[1:]}{len(v):04d}{v}" for k, v in fields.items()) + "}"


def _write(folder, name, lines):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text("".join(line + "\n" for line in lines), encoding="utf-8", newline="")


def test_runs_append_and_every_form_of_a_spec_works(spark, tmp_path):
    good = [_record(_001="ann", _002="3", _003=".5"), _record(_001="", _002="4"), _record(_001="bo", _002="5", _003="")]
    bad = [_record(_001="cy"), _record(_001="di", _002=""), _record(_001="ed", _002="1", _003="x"), "broken", ""]
    _write(tmp_path / "in", "a team-2001-goals.mpac", good + bad)
    _write(tmp_path / "in", "a team-2002-goals.mpac", good[:1])
    (tmp_path / "spec.json").write_text(json.dumps(STACKED))
    out, refused = str(tmp_path / "out"), str(tmp_path / "refused")
    load_files(spark, str(tmp_path / "spec.json"), str(tmp_path / "in/*-2001-goals.mpac"), out, {"year": 2001}, quarantine=refused)
    load_files(spark, json.dumps(STACKED), str(tmp_path / "in/*-2002-goals.mpac"), out, {"year": "2002"})
    load_files(spark, STACKED, str(tmp_path / "in/*-2002-goals.mpac"), out, {"year": 2002})
    got = sorted(map(tuple, spark.read.parquet(out).collect()))
    assert got == [(2001, "", 4, None), (2001, "ann", 3, 0.5), (2001, "bo", 5, None), (2002, "ann", 3, 0.5), (2002, "ann", 3, 0.5)]
    reasons = sorted(r["reject"] for r in spark.read.parquet(refused).collect())
    assert reasons == ["bad_number", "bad_number", "malformed", "malformed", "missing_id"]


def test_a_load_can_stop_at_a_missing_value(spark, tmp_path):
    _write(tmp_path / "in", "x.mpac", [_record(_001="ann", _002="3"), _record(_001="bo")])
    with pytest.raises(Exception, match="NULL in non-nullable column goals"):
        load_files(spark, STACKED, str(tmp_path / "in"), str(tmp_path / "out"), {"year": 2001}, fail_on_null=True)


def test_many_small_files_are_read_by_few_tasks(spark, tmp_path):
    for i in range(400):
        _write(tmp_path / "in", f"{i}.mpac", [_record(_001=f"p{i}", _002=str(i))])
    context, cost = spark.sparkContext, spark.conf.get("spark.sql.files.openCostInBytes")
    context.setJobGroup("small files", "a load of many small files")
    try:
        load_files(spark, STACKED, str(tmp_path / "in"), str(tmp_path / "out"), {"year": 2001})
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup("small files") for s in tracker.getJobInfo(job).stageIds}
    tasks = [info.numTasks for info in map(tracker.getStageInfo, stages) if info]
    assert tasks and max(tasks) <= context.defaultParallelism + 1
    assert spark.conf.get("spark.sql.files.openCostInBytes") == cost
    assert sorted(r["goals"] for r in spark.read.parquet(str(tmp_path / "out")).collect()) == list(range(400))


def test_delimited_files_with_a_header(spark, tmp_path):
    spec = [{"name": "town", "dt": "string", "nullable": "True", "param": "town"},
            {"name": "lat", "dt": "double", "nullable": "True", "pos": 0}, {"name": "what", "dt": "string", "nullable": "True", "pos": 1}]
    _write(tmp_path / "in", "x.csv", ["lat,what", '1.5,"fire, small"', ",flood", "north,storm"])
    load_files(spark, spec, str(tmp_path / "in"), str(tmp_path / "out"), {"town": "Ayr"}, header="lat,what")
    assert sorted(map(str, map(tuple, spark.read.parquet(str(tmp_path / "out")).collect()))) == [
        "('Ayr', 1.5, 'fire, small')", "('Ayr', None, 'flood')"]


def test_keys_of_a_spec(spark):
    assert read_spec(spark, STACKED).keys() == ["season", "name"]
    assert read_spec(spark, {k: v for k, v in STACKED.items() if k != "keyfields"}).keys() == ["season"]
