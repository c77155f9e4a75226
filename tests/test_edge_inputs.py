"""Jobs on inputs that are empty, have no valid request, or hold very large numbers and stray line breaks."""

import datetime

import pytest

from stackline.plans import requests, sections, team_seasons
from stackline.sources.tables import read_table
from stackline.streaming import current_sections, run_section_upsert, run_word_count
from stackline.streaming.jobs import latest_word_counts

LINES = "file_path string, file_mtime timestamp_ntz, line_no int, value string"
WHEN = datetime.datetime(2020, 1, 1)


def record(**fields):
    """A made-up stacked line; ``f12="x"`` is field 012."""
    return "{" + "".join(f"{int(k[1:]):03}{len(v):04}{v}" for k, v in fields.items()) + "}"


@pytest.fixture
def folder(spark, odd, tmp_path):
    """A folder with the specs of ``odd``; ``write`` adds a table of lines by path."""

    def write(name, files):
        rows = [(path, WHEN, n, value) for path, values in files.items() for n, value in enumerate(values, 1)]
        spark.createDataFrame(rows, LINES).write.parquet(str(tmp_path / f"{name}.parquet"))

    read_table(spark, odd, "layout_specs").write.parquet(str(tmp_path / "layout_specs.parquet"))
    return str(tmp_path), write


def test_audits_add_beyond_32_bits(spark, folder):
    root, write = folder
    most = str(2**31 - 1)
    skater = {f"f{n}": "1" for n in range(9, 21)} | {"f1": "a01", "f12": most, "f17": most, "f13": most, "f14": most, "f18": most}
    write("section_lines", {
        "nhl/North-2015-all_skaters.mpac": [record(**dict(sorted(skater.items(), key=lambda x: int(x[0][1:]))))],
        "nhl/North-2015-all_goalies.mpac": [record(f11=most, f14="5", f15=most), record(f11="3", f14="5", f15="2")],
    })
    write("season_lines", {"nhl/2015-season.mpac": [record(f2="North", f4="10", f5=most, f10="1"), record(f2="South", f4="5", f5="2", f10="1")]})
    checks = [(r["line_no"], r["check_name"]) for r in sections.skater_invariant_audit(spark, root).collect()]
    assert sorted(checks) == [(1, "assists_split"), (1, "goals_split"), (1, "points_sum")]
    assert [r["line_no"] for r in sections.goalie_invariant_audit(spark, root).collect()] == [1]
    assert [(r["team_name"], r["expected_points"]) for r in team_seasons.team_points_audit(spark, root).collect()] == [("North", None)]


def test_a_log_without_a_valid_request_loads_nothing(spark, odd, folder):
    root, write = folder
    write("season_lines", {"nhl/2015-season.mpac": [record(f1="OWL")]})
    write("section_lines", {})
    log = read_table(spark, odd, "load_requests")
    made = [(1, "specs/unknown.json", 2015, "nhl/2015-season.mpac", "warehouse/team_seasons", WHEN), (2, "specs/season.json", None, "nhl/2015-season.mpac", "warehouse/team_seasons", WHEN)]
    spark.createDataFrame(made, log.schema).write.parquet(f"{root}/load_requests.parquet")
    columns = [c for c in read_columns(requests.season_ingest_job(spark, root)) if c != "request_id"]
    assert columns[:4] == ["file_path", "line_no", "season", "team_key"] and len(columns) == 34
    assert read_columns(requests.season_ingest_rerun_safe(spark, root)) == columns


def read_columns(df):
    assert df.count() == 0
    return df.columns


def test_streams_without_input_have_empty_tables(spark, odd, tmp_path):
    landing = str(tmp_path / "landing")
    spark.createDataFrame([], LINES).write.parquet(landing)
    run_word_count(spark, landing, str(tmp_path / "a"), str(tmp_path / "counts"))
    assert read_columns(latest_word_counts(spark, str(tmp_path / "counts"))) == ["word", "n"]
    run_section_upsert(spark, landing, sections.section_table_columns(spark, odd)["all_skaters"], str(tmp_path / "b"), str(tmp_path / "table"))
    assert "player_link" in read_columns(current_sections(spark, str(tmp_path / "table")))
