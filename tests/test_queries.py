"""Whole queries on the small tables with odd rows, against plain-Python versions."""

from collections import Counter

import pandas as pd
import pytest

from stackline.plans import deliveries, sections, team_seasons, verse
from tests import brute


@pytest.fixture(scope="module")
def regular(odd):
    return brute.skaters(odd)


def test_validate_framing(spark, odd):
    got = {(r["table_name"], r["file_path"], pd.Timestamp(r["file_mtime"]), r["line_no"], r["reason"])
           for r in deliveries.validate_framing(spark, odd).collect()}
    assert got == brute.framing_failures(odd)


def test_season_lines_accepted_or_rejected(spark, odd):
    accepted = team_seasons.load_and_query_job(spark, odd).count()
    rejected = team_seasons.season_rejects(spark, odd).count()
    assert accepted + rejected == len(brute.newest(brute.table(odd, "season_lines")))


def test_word_count(spark, odd):
    got = {r["word"]: r["n"] for r in verse.word_count_job(spark, odd).collect()}
    want = Counter(w for v in brute.table(odd, "verse_lines")["value"] for w in brute.words(v))
    assert got == dict(want)


def test_approx_heavy_words_guarantees(spark, odd):
    counts = Counter(w for v in brute.table(odd, "verse_lines")["value"] for w in brute.words(v))
    n = sum(counts.values())
    got = {r["word"]: r["n_est"] for r in verse.approx_heavy_words(spark, odd).collect()}
    for w, c in counts.items():
        if c >= 0.005 * n:
            assert w in got
        if c < 0.0025 * n:
            assert w not in got
    for w, est in got.items():
        assert abs(est - counts[w]) <= 0.001 * n


def test_approx_distinct_words_error(spark, odd):
    lines = brute.table(odd, "verse_lines")
    truth = {p: len({w for v in g["value"] for w in brute.words(v)}) for p, g in lines.groupby("file_path")}
    got = {r["file_path"]: r["distinct_words"] for r in verse.approx_distinct_words(spark, odd).collect()}
    assert set(got) == set(truth)
    for p, t in truth.items():
        assert abs(got[p] - t) <= max(1, 0.15 * t)


def test_file_name_params(spark, odd):
    got = {r["file_path"]: (r["league"], r["team"], r["season"], r["section"])
           for r in sections.file_name_params(spark, odd).collect()}
    for p in brute.table(odd, "section_lines")["file_path"].unique():
        m = brute.SECTION.match(p)
        assert got[p] == (m.group(1), m.group(2), int(m.group(3)), m.group(4))


def test_roster_dedup_has_no_repeats(spark, odd):
    rows = sections.roster_dedup(spark, odd).collect()
    keys = [(r["file_path"],) + tuple(r[c] for c, _ in sections.ROSTER_FIELDS) for r in rows]
    assert len(keys) == len(set(keys))


def test_skater_invariants(spark, odd):
    got = {(r["file_path"], r["line_no"], r["check_name"]) for r in sections.skater_invariant_audit(spark, odd).collect()}
    lines = brute.newest(brute.table(odd, "section_lines"))
    ids = {"points": "009", "shots": "010", "goals": "012", "ev": "013", "pp": "014", "gw": "015", "sh": "016",
           "assists": "017", "aev": "018", "app": "019", "ash": "020"}
    want = set()
    for r in lines.itertuples():
        m = brute.SECTION.match(r.file_path)
        if not m or m.group(4) not in ("all_skaters", "all_skaters_playoffs"):
            continue
        reason, f = brute.scan(r.value, *brute.dialect(r.file_path))
        if reason:
            continue
        v, bad = {}, False
        for k, fid in ids.items():
            v[k], b = brute.typed(f.get(fid), "i")
            bad = bad or b
        if bad:
            continue

        def fails(*xs):
            return all(x is not None for x in xs)

        if fails(v["points"], v["goals"], v["assists"]) and v["points"] != v["goals"] + v["assists"]:
            want.add((r.file_path, r.line_no, "points_sum"))
        if fails(v["goals"], v["ev"], v["pp"], v["sh"]) and v["goals"] != v["ev"] + v["pp"] + v["sh"]:
            want.add((r.file_path, r.line_no, "goals_split"))
        if fails(v["assists"], v["aev"], v["app"], v["ash"]) and v["assists"] != v["aev"] + v["app"] + v["ash"]:
            want.add((r.file_path, r.line_no, "assists_split"))
        if v["shots"] is not None and ((f.get("011") in (None, "")) != (v["shots"] == 0)):
            want.add((r.file_path, r.line_no, "shot_pct_presence"))
    assert got == want
