"""More queries on the small tables with odd rows, against plain-Python versions."""

import csv
import re
from datetime import datetime

import pandas as pd

from stackline.plans import deliveries, requests, sections
from tests import brute

TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\Z")


def _time_ok(text: str) -> bool:
    if not TIME.match(text):
        return False
    try:
        datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        return True
    except ValueError:
        return False


def test_delivery_inventory(spark, odd):
    want = {}
    for t in ("season_lines", "section_lines"):
        df = brute.table(odd, t).drop_duplicates(["file_path", "file_mtime", "line_no"])
        for (path, mtime), g in df.groupby(["file_path", "file_mtime"]):
            bad = sum(1 for v in g["value"] if brute.scan(v, *brute.dialect(path))[0])
            want[(t, path, pd.Timestamp(mtime))] = [g["line_no"].nunique(), bad]
        for path, g in df.groupby("file_path"):
            for rank, m in enumerate(sorted(g["file_mtime"].unique(), reverse=True), 1):
                want[(t, path, pd.Timestamp(m))].append(rank)
    got = {(r["table_name"], r["file_path"], pd.Timestamp(r["file_mtime"])): [r["lines"], r["malformed"], r["rank"]]
           for r in deliveries.delivery_inventory(spark, odd).collect()}
    assert got == want


def _glob(pattern: str, path: str) -> bool:
    return re.fullmatch("".join("[^/]*" if c == "*" else re.escape(c) for c in pattern), path) is not None


def test_load_request_validation(spark, odd):
    reqs = brute.table(odd, "load_requests").sort_values(["requested_at", "request_id"])
    specs = set(brute.table(odd, "layout_specs")["spec_path"])
    paths = set(brute.table(odd, "season_lines")["file_path"]) | set(brute.table(odd, "section_lines")["file_path"])
    seen, want = set(), {}
    for r in reqs.itertuples():
        year = None if pd.isna(r.year) else int(r.year)
        m = re.search(r"[0-9]{4}", r.input_path.rsplit("/", 1)[-1])
        if r.spec_path not in specs:
            status = "unknown_spec"
        elif year is None:
            status = "missing_year"
        elif not any(_glob(r.input_path, p) for p in paths):
            status = "no_input"
        elif m and int(m.group(0)) != year:
            status = "year_mismatch"
        else:
            status = "ok"
        key = (r.spec_path, year, r.input_path, r.output_path)
        want[r.request_id] = (status, key in seen)
        seen.add(key)
    got = {r["request_id"]: (r["status"], r["is_repeat"]) for r in requests.load_request_validation(spark, odd).collect()}
    assert got == want


def test_section_type_inference(spark, odd):
    lines = brute.newest(brute.table(odd, "section_lines"))
    counts = {}
    for r in lines.itertuples():
        m = brute.SECTION.match(r.file_path)
        reason, f = brute.scan(r.value, *brute.dialect(r.file_path))
        if not m or reason:
            continue
        counts.setdefault(m.group(4), []).append(f)
    got = {(r["section"], r["field_id"]): (r["present"], r["empty"], r["absent"], r["inferred_type"])
           for r in sections.section_type_inference(spark, odd).collect()}
    for (section, fid), (present, empty, absent, kind) in got.items():
        values = [f.get(fid) for f in counts.get(section, [])]
        full = [v for v in values if v]
        assert present == len(full)
        assert empty == sum(1 for v in values if v == "")
        assert absent == sum(1 for v in values if v is None)
        if not full:
            assert kind is None
        elif all(brute.INT.match(v) for v in full):
            assert kind == "int"
        elif all(brute.DEC.match(v) for v in full):
            assert kind == "float"
        else:
            assert kind == "string"


def test_merging_deliveries_in_batches_equals_one_merge(spark, odd):
    from pyspark.sql import functions as F

    lines = deliveries.all_stacked_lines(spark, odd).select("table_name", "file_path", "file_mtime", "line_no", "value")
    cut = lines.agg(F.percentile_approx("file_mtime", 0.5)).first()[0]
    first = deliveries.merge_deliveries(None, lines.where(F.col("file_mtime") <= F.lit(cut)))
    both = deliveries.merge_deliveries(first, lines.where(F.col("file_mtime") > F.lit(cut)))
    once = deliveries.merge_deliveries(None, lines)
    assert sorted(map(tuple, both.collect())) == sorted(map(tuple, once.collect()))
    assert once.count() == deliveries.latest_delivery_merge(spark, odd).count()


def test_current_lines_store_upserts_and_compacts(spark, odd):
    import tempfile

    from pyspark.sql import functions as F

    lines = deliveries.all_stacked_lines(spark, odd).select("table_name", "file_path", "file_mtime", "line_no", "value")
    want = sorted(map(tuple, deliveries.merge_deliveries(None, lines).collect()))
    store = deliveries.CurrentLinesStore(spark, tempfile.mkdtemp(prefix="store-"))
    cut = lines.agg(F.percentile_approx("file_mtime", 0.5)).first()[0]
    store.merge(lines.where(F.col("file_mtime") > F.lit(cut)))
    # Older deliveries arriving late change nothing.
    store.merge(lines.where(F.col("file_mtime") <= F.lit(cut)))
    assert sorted(map(tuple, store.current().select(*lines.columns).collect())) == want
    store.compact()
    assert sorted(map(tuple, store.current().select(*lines.columns).collect())) == want
    got = deliveries.latest_delivery_merge(spark, odd)
    assert sorted(map(tuple, got.select(*lines.columns).collect())) == want


def test_current_lines_are_shuffled_for_one_join_only(spark, tmp_path, monkeypatch):
    from datetime import datetime

    from stackline.sources.committed import CommittedTables

    days = [None, *(datetime(2020, 1, d) for d in (1, 2, 3))]
    schema = "table_name string, file_path string, file_mtime timestamp_ntz, line_no int, value string"
    line = lambda path, day, no, value: ("t", path, days[day], no, value)
    # Made-up deliveries, some with repeated lines or without a path, time, number or text.
    first = [line("a", 1, 1, "old"), line("a", 1, 2, "old"), line("b", 2, 1, "b"), line("b", 2, 1, "b"), line("c", 1, None, None), line("c", 1, None, None)]
    second = [line("a", 2, 1, "new"), line("a", 3, 1, "newest"), line("a", 3, 1, "newest"), line("b", 1, 1, "late"), line("b", 2, 2, "same time"),
              line("d", 0, 1, "no time"), line(None, 1, 1, "no path")]
    written, commit = [], CommittedTables.commit

    def spied(tables, rows, base=False, **options):
        written.append(rows["lines"])
        return commit(tables, rows, base, **options)

    monkeypatch.setattr(CommittedTables, "commit", spied)
    store = deliveries.CurrentLinesStore(spark, str(tmp_path / "lines"))
    for batch in (first, second, []):
        store.merge(spark.createDataFrame(batch, schema))
    want = {line("a", 3, 1, "newest"), line("b", 2, 1, "b"), line("c", 1, None, None)}
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    for compacted in (False, True):
        got = [tuple(r) for r in store.current().collect()]
        assert len(got) == len(want) and set(got) == want
        if not compacted:
            store.compact()
    assert "Join" not in plan(store.current()) and "Aggregate" not in plan(store.current())
    # The join with the held deliveries is on the list of files, below the one that picks the lines.
    assert plan(written[1]).index("Join LeftSemi") < plan(written[1]).index("Join LeftOuter")


def test_every_spec_of_the_table_is_loaded(spark, data_root):
    from stackline.plans.generic import generic_spec_ingest
    from stackline.sources.tables import read_table

    folder = f"{data_root}/sf0.001"
    rows = {(r["spec_path"], r["input"]): r["rows_loaded"] for r in generic_spec_ingest(spark, folder).collect()}
    assert {path for path, _ in rows} == {r["spec_path"] for r in read_table(spark, folder, "layout_specs").collect()}
    assert rows["specs/all_skaters.json", "section_lines all_skaters"] > 0
    assert rows["specs/all_skaters.json", "section_lines all_skaters_playoffs"] > 0
    others = {
        ("season", "season_lines *.mpac"), ("season_legacy", "season_lines *.lgc"), ("season_flat", "season_lines *.mpac"), ("calls", "call_lines"),
        ("verse", "verse_lines"), ("all_goalies", "section_lines all_goalies"), ("all_goalies", "section_lines all_goalies_playoffs"),
    }
    assert all(rows[f"specs/{name}.json", read] > 0 for name, read in others)
