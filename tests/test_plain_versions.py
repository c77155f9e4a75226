"""Every value of whole queries against plain-Python versions, on the odd tables with made-up rows added."""

import csv
import datetime
import json
import re
from collections import Counter

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stackline.plans import requests, sections, specs, team_seasons
from tests import brute
from tests.test_edge_inputs import record

WHEN = datetime.datetime(2020, 1, 1)
LINE_TABLES = ("season_lines", "section_lines")
ROSTER = ["player_name", "player_link", "birth_date", "age", "weight", "height", "country", "pos", "number", "shoots_and_catches", "years_experience"]


def team(name, **other):
    """A made-up team season with all 31 ids."""
    return record(**{f"f{n}": other.get(f"f{n}", name if n < 3 else str(n)) for n in range(1, 32)})


def roster(link, **other):
    """A made-up roster line."""
    made = {"f1": "Ann", "f2": link, "f3": "March 5, 1990", "f4": "25", "f5": "190", "f6": "6-1", "f7": "se", "f8": "C", "f9": "7", "f10": "L/-", "f11": "3"} | other
    return record(**{k: v for k, v in made.items() if v is not None})


# Made up for these tests: each file holds rows that the queries treat in different ways.
MADE = {
    "season_lines": {
        "made/2015-season.mpac": [
            team("North", f4="12", f5="5", f10="2"), team("South", f4="13", f5="5", f10="2"), team("West", f4=""), team("Far", f9=".5", f15="-.25", f16="x"), record(f2="Few", f4="1"), "", "{001",
        ],
        "made/1995-season.lgc": ["<01003OLD02005Older040011050011100011>", "<0103OLD>", "<>"],
    },
    "section_lines": {
        "made/North-2015-all_goalies.mpac": [record(f1="g1", f11="20", f14="25", f15="5"), record(f1="g2", f11="20", f14="26", f15="5"), record(f1="g3", f11="20", f14="26"), record(f1="g4", f11="x", f14="26", f15="1")],
        "made/North-2015-all_goalies_playoffs.mpac": [record(f11="1", f14="0", f15="0")],
        "made/North-2015-all_roster.mpac": [
            roster("a01"), roster("a01"), roster("a02", f3="February 30, 1990", f6="6-", f10="-/R", f11="R"), roster("a01", f9="8"), roster("a03", f3=None, f4="old"),
            roster("a04", f3="May 14, 1988", f6="5-11", f10="L/R", f11="x"), roster("a05", f3="1990-03-05", f6="", f10="LR", f11=""), roster(None),
        ],
        "made/North-2015-all_skaters.mpac": [record(f1="a01", f12="3", f17="4"), record(f1="a01", f12="", f17="1"), record(f1="a02", f12="x"), record(f1="b09", f12="0", f17="0"), record(f12="1"), record(f1="a01", f11=".5", f12="+3")],
        "made/North-2015-all_skaters_playoffs.mpac": [record(f1="a01", f7=text) for text in ("12:34", "1:60", "", "100:05", "1:5", ":10")] + [record(f7="0:01"), record(f1="a05")],
        "made/East-2015-all_skaters.mpac": [record(f1="a01", f12="1", f17="1")],
    },
}
REQUESTS = [
    ("specs/season.json", 2030, "made/2015-season.mpac", "warehouse/team_seasons"),
    ("specs/season.json", 2030, "made/2015-season.mpac", "warehouse/team_seasons"),
    ("specs/season_legacy.json", 1995, "made/*-season.lgc", "warehouse/team_seasons"),
    ("specs/unknown.json", 2015, "made/2015-season.mpac", "warehouse/team_seasons"),
    ("specs/season.json", None, "made/2015-season.mpac", "warehouse/team_seasons"),
    ("specs/verse.json", 2015, "made/*-2015-all_goalies.mpac", "warehouse/skater_seasons"),
    ("specs/verse.json", None, "made/*-season.mpac", "warehouse/skater_seasons"),
]
CALLS = [
    "lat,lng", '1.5,-2,"a, ""b""",1,EMS: X,2020-01-02 03:04:05,t,a,1', "+.5,x,d,1,EMS,2020-02-30 00:00:00,t,a,1.5", "1,2,d,1,t", ",,,,,,,,", "1,2,3,4,5,2020-01-02,7,8,9,10",
    "1,2,3,4,5,0000-00-00 00:00:00,7,8,2147483648", "",
]


@pytest.fixture(scope="module")
def folder(odd, tmp_path_factory):
    root = tmp_path_factory.mktemp("made")

    def write(name, rows=()):
        held = pq.read_table(f"{odd}/{name}.parquet")
        pq.write_table(pa.concat_tables([held, pa.Table.from_pylist(list(rows), held.schema)]), root / f"{name}.parquet")

    for name, files in MADE.items():
        write(name, [dict(file_path=p, file_mtime=WHEN, line_no=n, value=v) for p, lines in files.items() for n, v in enumerate(lines, 1)])
    write("load_requests", [dict(request_id=1000 + i, spec_path=s, year=y, input_path=p, output_path=o, requested_at=WHEN) for i, (s, y, p, o) in enumerate(REQUESTS)])
    write("call_lines", [dict(file_path="calls/PA/Made/2020-01.csv", file_mtime=WHEN, line_no=n, value=v) for n, v in enumerate(CALLS, 1)])
    write("layout_specs")
    write("verse_lines")
    return str(root)


def plain(value):
    if isinstance(value, dict):
        return tuple(sorted(value.items()))
    return value


def same(df, columns, want):
    """All rows of ``df``, repeats counted, are those of ``want``, and there are some."""
    assert df.columns == (columns.split() if isinstance(columns, str) else columns)
    got = Counter(tuple(plain(v) for v in row) for row in df.collect())
    want = Counter(tuple(plain(v) for v in row) for row in want)
    assert want and got == want, (list((got - want).items())[:3], list((want - got).items())[:3])


def decoded(folder, name, current=True):
    """Each well-formed line with its fields."""
    lines = brute.table(folder, name)
    for r in (brute.newest(lines) if current else lines).itertuples():
        reason, fields = brute.scan(r.value, *brute.dialect(r.file_path))
        if not reason:
            yield r, fields


def of_section(folder, *wanted):
    for r, f in decoded(folder, "section_lines"):
        league, name, season, section, _ = brute.SECTION.match(r.file_path).groups()
        if section in wanted:
            yield r, f, section, (league, name, int(season))


def ints(fields, *ids):
    """The typed values of ``ids``, or None where one is missing or bad."""
    values = [brute.typed(fields.get(i), "i")[0] for i in ids]
    return None if None in values else values


def spec_of(folder, path):
    held = brute.table(folder, "layout_specs").set_index("spec_path")["content"]
    return json.loads(held[path])


def strict(folder, r, spec_path, year):
    """``(reason, values)`` of a team-season line under a nested spec."""
    spec = spec_of(folder, spec_path)
    p = spec["parser"]
    reason, fields = brute.scan(r.value, p["field_id_size"], p["field_length_size"], p["record_start_char"], p["record_end_char"])
    if reason:
        return "malformed", None
    own = [(c["parsing"]["field_id"], c["dt"]) for c in spec["fields"] if "field_id" in c["parsing"]]
    if any(i not in fields for i, _ in own):
        return "missing_id", None
    values = [(fields[i], False) if dt == "string" else brute.typed(fields[i], dt[0]) for i, dt in own]
    if any(bad or v is None for v, bad in values):
        return "bad_number", None
    return None, (year, *(v for v, _ in values))


def seasons(folder):
    for r in brute.newest(brute.table(folder, "season_lines")).itertuples():
        path = "specs/season_legacy.json" if r.file_path.endswith(".lgc") else "specs/season.json"
        yield r, *strict(folder, r, path, int(brute.SEASON.match(r.file_path).group(2)))


def season_columns(folder):
    return [c["name"] for c in spec_of(folder, "specs/season.json")["fields"]]


def asked(folder, tables):
    """Each request with a known spec, with the current lines that it names."""
    known = set(brute.table(folder, "layout_specs")["spec_path"])
    lines = pd.concat([brute.newest(brute.table(folder, t)) for t in tables])
    for q in brute.table(folder, "load_requests").itertuples():
        if q.spec_path in known:
            rx = re.compile("".join("[^/]*" if c == "*" else re.escape(c) for c in q.input_path))
            paths = {p for p in lines["file_path"].unique() if rx.fullmatch(p)}
            for r in lines[lines["file_path"].isin(paths)].itertuples():
                yield q, None if pd.isna(q.year) else int(q.year), r


def test_scans_of_all_deliveries(spark, folder):
    columns = "file_path file_mtime line_no fields"
    for query, name in ((sections.stacked_record_scan, "section_lines"), (team_seasons.stacked_dialect_scan, "season_lines")):
        same(query(spark, folder), columns, [(r.file_path, r.file_mtime.to_pydatetime(), r.line_no, f) for r, f in decoded(folder, name, current=False)])


def test_team_seasons_as_view_files_and_table(spark, folder):
    names = season_columns(folder)
    rows = [(r.file_path, r.line_no, *values) for r, reason, values in seasons(folder) if not reason]
    same(team_seasons.load_and_query_job(spark, folder), ["file_path", "line_no", *names], rows)
    same(team_seasons.season_rejects(spark, folder), "file_path line_no reason", [(r.file_path, r.line_no, reason) for r, reason, _ in seasons(folder) if reason])

    values = [row[2:] for row in rows]
    last = max(v[0] for v in values)
    same(team_seasons.parquet_append(spark, folder), names, values + [v for v in values if v[0] == last])
    table = team_seasons.external_parquet_table(spark, folder)
    same(table, names, values)
    kinds = {"int": "int", "float": "float", "string": "string"}
    assert [t for _, t in table.dtypes] == [kinds[c["dt"]] for c in spec_of(folder, "specs/season.json")["fields"]]

    points, goals = names.index("points"), names.index("goals")
    by_year = {y: [v for v in values if v[0] == y] for y in {v[0] for v in values}}
    same(team_seasons.temp_view_sql(spark, folder), "season teams points goals", [(y, len(vs), sum(v[points] for v in vs), sum(v[goals] for v in vs)) for y, vs in by_year.items()])


def test_requested_runs(spark, folder):
    runs = list(asked(folder, ["season_lines"]))
    rows = []
    for q, year, r in runs:
        if year is not None and q.output_path == "warehouse/team_seasons":
            reason, values = strict(folder, r, q.spec_path, year)
            if not reason:
                rows.append((q.request_id, r.file_path, r.line_no, *values))
    assert {1000, 1001} <= {row[0] for row in rows}
    same(requests.season_ingest_job(spark, folder), ["request_id", "file_path", "line_no", *season_columns(folder)], rows)

    # Of all runs over a file, the restartable ingest keeps the last one's year.
    when = {q.request_id: (q.requested_at, q.request_id) for q, _, _ in runs}
    last = {}
    for row in rows:
        last[row[1]] = max(last.get(row[1], row[0]), row[0], key=when.get)
    same(requests.season_ingest_rerun_safe(spark, folder), ["file_path", "line_no", *season_columns(folder)], [row[1:] for row in rows if row[0] == last[row[1]]])


def test_run_parameters_and_formats(spark, folder):
    stamped, loaded = [], []
    for q, year, r in asked(folder, LINE_TABLES):
        spec = spec_of(folder, q.spec_path)
        if spec["parser"]["type"].lower() != "stackedfieldspecification":
            loaded.append((q.request_id, r.file_path, r.line_no, "raw", None, r.value))
            continue
        size = spec["parser"]["field_id_size"]
        reason, f = brute.scan(r.value, size, spec["parser"]["field_length_size"], spec["parser"]["record_start_char"], spec["parser"]["record_end_char"])
        if reason:
            continue
        loaded.append((q.request_id, r.file_path, r.line_no, "stacked", f, None))
        if year is not None and brute.SEASON.match(r.file_path) and any(p["name"] == "year" for p in spec.get("params", [])):
            stamped.append((q.request_id, r.file_path, r.line_no, year, f.get("1".zfill(size)), f.get("2".zfill(size))))
    assert {row[3] for row in loaded} == {"raw", "stacked"} and 2030 in {row[3] for row in stamped}
    same(requests.format_dispatch_load(spark, folder), "request_id file_path line_no format fields value", loaded)
    same(requests.param_columns(spark, folder), "request_id file_path line_no season team_key team_name", stamped)


def roster_rows(folder):
    """Typed roster lines, those of a file that are equal counted once."""
    first = {}
    for r, f, _, where in of_section(folder, "all_roster"):
        cells = [brute.typed(f.get(f"{i:03}"), "i" if name in ("age", "weight", "number") else "s") for i, name in enumerate(ROSTER, 1)]
        if not any(bad for _, bad in cells):
            key = (r.file_path, where, tuple(v for v, _ in cells))
            first[key] = min(first.get(key, r.line_no), r.line_no)
    return [(path, n, where, values) for (path, where, values), n in first.items()]


def test_rosters(spark, folder):
    held = roster_rows(folder)
    same(sections.roster_dedup(spark, folder), ["file_path", "line_no", "league", "team", "season", *ROSTER], [(path, n, *where, *values) for path, n, where, values in held])

    by_player = {}
    for _, n, where, v in held:
        by_player.setdefault((*where, v[1]), []).append((n, v[2], v[6], v[8]))
    rows = []
    for r, f, _, where in of_section(folder, "all_skaters"):
        (goals, a), (assists, b) = brute.typed(f.get("012"), "i"), brute.typed(f.get("017"), "i")
        link = f.get("001")
        if not (a or b):
            for n, *values in (by_player.get((*where, link)) if link is not None else None) or [(None,) * 4]:
                rows.append((r.file_path, r.line_no, n, *where, link, goals, assists, *values))
    same(sections.skater_roster_join(spark, folder), "file_path line_no roster_line_no league team season player_link goals assists birth_date country number", rows)


def test_roster_profiles(spark, folder):
    def date(text):
        try:
            return datetime.datetime.strptime(text or "", "%B %d, %Y").date()
        except ValueError:
            return None

    def profile(f):
        height = re.fullmatch("([0-9]+)-([0-9]+)", f.get("006", ""))
        hands = f.get("010", "").split("/")
        shoots, catches = (None if h in ("-", "") else h for h in (hands if len(hands) == 2 else ("", "")))
        years = f.get("011", "")
        return date(f.get("003")), int(height[1]) * 12 + int(height[2]) if height else None, 0 if years == "R" else int(years) if years.isdigit() else None, shoots, catches

    same(sections.roster_profile_parse(spark, folder), "file_path line_no player_link birth_date height_in experience shoots catches", [(r.file_path, r.line_no, f.get("002"), *profile(f)) for r, f, _, _ in of_section(folder, "all_roster")])


def test_players_without_a_roster_line(spark, folder):
    known = {(*where, f.get("002")) for _, f, _, where in of_section(folder, "all_roster") if "002" in f}
    stats = of_section(folder, "all_skaters", "all_skaters_playoffs", "all_goalies", "all_goalies_playoffs")
    same(sections.unmatched_stats_report(spark, folder), "file_path line_no section league team season player_link", [(r.file_path, r.line_no, section, *where, f.get("001")) for r, f, section, where in stats if (*where, f.get("001")) not in known])


def test_audits(spark, folder):
    goalies = [(r, ints(f, "011", "014", "015")) for r, f, _, _ in of_section(folder, "all_goalies", "all_goalies_playoffs")]
    same(sections.goalie_invariant_audit(spark, folder), "file_path line_no saves shots_against goals_against", [(r.file_path, r.line_no, *v) for r, v in goalies if v and v[1] != v[0] + v[2]])

    teams, named = [], set()
    for r, f in decoded(folder, "season_lines"):
        size = brute.dialect(r.file_path)[0]
        league, year, _ = brute.SEASON.match(r.file_path).groups()
        name, v = f.get("2".zfill(size)), ints(f, *(n.zfill(size) for n in ("4", "5", "10")))
        if name is not None:
            named.add((league, int(year), name))
            if v and v[0] != 2 * v[1] + v[2]:
                teams.append((r.file_path, r.line_no, int(year), name, *v, 2 * v[1] + v[2]))
    same(team_seasons.team_points_audit(spark, folder), "file_path line_no season team_name points wins losses_ot expected_points", teams)

    filed = {(m[1], int(m[3]), m[2]) for m in map(brute.SECTION.match, brute.table(folder, "section_lines")["file_path"].unique())}
    want = [(league, year, name, "season_only") for league, year, name in named - filed] + [(league, year, name, "sections_only") for league, year, name in filed - named]
    assert {row[3] for row in want} == {"season_only", "sections_only"}
    same(sections.team_name_reconcile(spark, folder), "league season team side", want)


def test_columns_of_every_spec(spark, folder):
    rows = []
    for r in brute.table(folder, "layout_specs").itertuples():
        spec = json.loads(r.content)
        if isinstance(spec, list) and "map" in spec[0]:
            rows += [(r.spec_path, part["section"], n, name, "string", True, "field_id", f"{n:03}") for part in spec for n, name in enumerate(part["map"], 1)]
            continue
        for n, c in enumerate(spec if isinstance(spec, list) else spec["fields"], 1):
            source = c if isinstance(spec, list) else c["parsing"]
            found = [(kind, source[key]) for kind, key in (("param", "param"), ("field_id", "field_id"), ("field_id", "id"), ("pos", "pos")) if key in source]
            dt = c["dt"] if c["dt"] in ("int", "float", "double", "timestamp") else "string"
            rows.append((r.spec_path, "", n, c["name"], dt, c["nullable"] == "True", *(found or [("none", None)])[0]))
    same(specs.apply_table_spec(spark, folder), "spec_path section position name data_type nullable source_kind source", rows)


def test_typed_table_for_each_spec_and_input(spark, folder, tmp_path):
    from stackline.plans.generic import generic_spec_ingest

    counts = {(r["spec_path"], r["input"]): (r["rows_loaded"], r["rows_rejected"]) for r in generic_spec_ingest(spark, folder, str(tmp_path)).collect()}
    assert len(counts) == 14

    def table(name):
        return spark.read.parquet(f"{tmp_path}/{name}/refused=false").drop("reject", "reject_detail")

    for ext in ("mpac", "lgc"):
        judged = [(r, reason, values) for r, reason, values in seasons(folder) if r.file_path.endswith(ext)]
        rows = [(r.file_path, r.line_no, *values) for r, reason, values in judged if not reason]
        for name in ("season", "season_flat") if ext == "mpac" else ("season_legacy",):
            same(table(f"{name}/{ext}"), ["file_path", "line_no", *season_columns(folder)], rows)
            assert counts[f"specs/{name}.json", f"season_lines *.{ext}"] == (len(rows), len(judged) - len(rows))
    names = [name for name, _, _ in brute.SKATER_IDS]
    for section in ("all_skaters", "all_skaters_playoffs"):
        same(table(f"all_skaters/{section}"), ["file_path", "line_no", *names], [(r["file_path"], r["line_no"], *(r[n] for n in names)) for r in brute.skaters(folder, section)])
    maps = {part["section"]: part["map"] for part in spec_of(folder, "specs/team_file_formatting.json")}
    for section, columns in maps.items():
        rows = [(r.file_path, r.line_no, *(f.get(f"{i:03}") or None for i in range(1, len(columns) + 1))) for r, f, _, _ in of_section(folder, section)]
        same(table(f"team_file_formatting/{section}"), ["file_path", "line_no", *columns], rows)
    same(table("verse/verse_lines"), "file_path line_no value", [(r.file_path, r.line_no, r.value) for r in brute.table(folder, "verse_lines").itertuples()])
    assert counts["specs/calls.json", "call_lines"][0] == table("calls/call_lines").count() > 0
