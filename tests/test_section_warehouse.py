"""The section warehouse against plain Python, loaded at once and delivery by delivery."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from stackline.plans.sections import SectionWarehouse, section_table_columns, section_warehouse_job
from stackline.sources.committed import CommittedTables
from stackline.sources.tables import read_table
from tests import brute

KINDS = {"int": "i", "float": "f", "string": "s"}


def _judged(folder, layouts):
    """Per section: accepted rows by file and line, and how many lines each section and season has accepted and refused."""
    rows, counts = {}, {}
    for r in brute.newest(brute.table(folder, "section_lines")).itertuples():
        m = brute.SECTION.match(r.file_path)
        reason, fields = brute.scan(r.value, *brute.dialect(r.file_path))
        typed = [] if reason else [brute.typed(fields.get(i), KINDS[kind]) for i, _, kind in layouts[m.group(4)]]
        refused = bool(reason) or any(bad for _, bad in typed)
        counts.setdefault((m.group(4), int(m.group(3))), Counter())[refused] += 1
        if not refused:
            rows.setdefault(m.group(4), {})[r.file_path, r.line_no] = tuple(v for v, _ in typed)
    return rows, {k: (c[False], c[True]) for k, c in counts.items()}


def test_all_sections_loaded_at_once(spark, odd):
    want = _judged(odd, section_table_columns(spark, odd))[1]
    assert {(r[0], r[1]): (r[2], r[3]) for r in section_warehouse_job(spark, odd).collect()} == want


def test_one_load_decodes_lines_once_and_reads_without_a_join(spark, odd, tmp_path, monkeypatch):
    early, late = datetime(2020, 1, 1), datetime(2020, 1, 2)
    goalies, roster = "nhl/AAA-2001-all_goalies.mpac", "nhl/AAA-2001-all_roster.mpac"
    # Made-up lines: repeated and replaced ones, and some without a path, time, number or text.
    lines = [(goalies, early, 1, "old"), (goalies, late, 1, "001{0001}a$"), (goalies, late, 1, "001{0001}a$"), (goalies, late, None, "broken"), (goalies, None, 2, "no time"),
             (roster, early, 1, None), (roster, early, 1, None), (None, late, 1, "no path")]
    written, commit = {}, CommittedTables.commit

    def spied(tables, rows, base=False, **options):
        written.update(rows)
        return commit(tables, rows, base, **options)

    monkeypatch.setattr(CommittedTables, "commit", spied)
    warehouse = SectionWarehouse(spark, str(tmp_path / "w"), section_table_columns(spark, odd))
    warehouse.load(spark.createDataFrame(lines, "file_path string, file_mtime timestamp_ntz, line_no int, value string"))
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan(warehouse.summary())
    assert plan(written["all_goalies"]).count("ArrowEvalPython") == 1
    assert {(r[0], r[1]): r[2] + r[3] for r in warehouse.summary().collect()} == {("all_goalies", 2001): 2, ("all_roster", 2001): 1}
    assert {(r["file_path"], r["line_no"], r["file_mtime"]) for r in warehouse.quarantine().collect()} >= {(goalies, None, late), (roster, 1, early)}


def test_later_deliveries_replace_a_files_rows(spark, odd, tmp_path):
    layouts = section_table_columns(spark, odd)
    rows, _ = _judged(odd, layouts)
    lines = read_table(spark, odd, "section_lines")
    cut = lines.agg(F.percentile_approx("file_mtime", 0.5)).first()[0]
    warehouse = SectionWarehouse(spark, str(tmp_path / "w"), layouts)
    for part in (lines.where(F.col("file_mtime") <= F.lit(cut)), lines, lines):
        warehouse.load(part)
    for section in ("all_goalies", "all_roster"):
        names = [name for _, name, _ in layouts[section]]
        got = warehouse.read(section).select("file_path", "line_no", *names).collect()
        assert len(got) == len(rows[section]) and {tuple(r)[:2]: tuple(r)[2:] for r in got} == rows[section]
    refused = warehouse.quarantine().count()

    # A made-up later delivery without one sound line takes all the file's rows away.
    path = next(iter(rows["all_goalies"]))[0]
    bad = lines.where(F.col("file_path") == path).limit(1).select(
        "file_path", F.lit("2100-01-01 00:00:00").cast(lines.schema["file_mtime"].dataType).alias("file_mtime"), F.lit(1).alias("line_no"), F.lit("broken").alias("value"))
    was_refused = warehouse.quarantine().where(F.col("file_path") == path).count()
    warehouse.load(bad)
    left = {(r["file_path"], r["line_no"]) for r in warehouse.read("all_goalies").collect()}
    assert left == {k for k in rows["all_goalies"] if k[0] != path}
    assert warehouse.quarantine().count() == refused - was_refused + 1


def test_compaction_bounds_what_reads_go_through(spark, odd, tmp_path, monkeypatch):
    layouts = section_table_columns(spark, odd)
    lines = read_table(spark, odd, "section_lines").where("file_path like '%-all_goalies.mpac'")
    days = [F.lit(f"21{n:02}-01-01 00:00:00").cast(lines.schema["file_mtime"].dataType) for n in range(4)]
    whole = SectionWarehouse(spark, str(tmp_path / "whole"), layouts)
    whole.load(lines.withColumn("file_mtime", days[3]))
    parts = SectionWarehouse(spark, str(tmp_path / "parts"), layouts, most_loads=2)
    rows = lambda w: sorted(map(repr, w.read("all_goalies").collect()))
    commit = parts._tables.commit

    def stopped(tables, base=False, **options):
        if base:
            raise InterruptedError("made up: the run ends while it compacts")
        return commit(tables, base, **options)

    for n, day in enumerate(days):
        if n == 2:
            with monkeypatch.context() as patch, pytest.raises(InterruptedError):
                patch.setattr(parts._tables, "commit", stopped)
                parts.load(lines.withColumn("file_mtime", day))
            assert len(rows(parts)) == len(rows(whole))
        else:
            parts.load(lines.withColumn("file_mtime", day))
    assert parts._tables.depth() == 1
    assert rows(parts) == rows(whole) and rows(whole)
    assert parts.quarantine().count() == whole.quarantine().count()
