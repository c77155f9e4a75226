"""Plain-Python statements of what the queries return, for comparison on small tables.

Written independently of the library: they read the Parquet tables with
pandas and loop over rows.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pandas as pd

INT = re.compile(r"[+-]?[0-9]+\Z")
DEC = re.compile(r"[+-]?[0-9]*\.?[0-9]+\Z")
SECTION = re.compile(r"([^/]*)/(.*)-([0-9]{4})-([^-/]*)\.([A-Za-z]+)\Z")
SEASON = re.compile(r"([^/]*)/([0-9]{4})-season\.([A-Za-z]+)\Z")
SKATER_IDS = [("key", "001", "s"), ("player", "002", "s"), ("pos", "003", "s"), ("age", "004", "i"),
              ("games_played", "005", "i"), ("ice_time", "006", "i"), ("pen_min", "008", "i"),
              ("points", "009", "i"), ("shots", "010", "i"), ("shots_pct", "011", "f"),
              ("goals", "012", "i"), ("assists", "017", "i")]


def table(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def newest(df: pd.DataFrame) -> pd.DataFrame:
    top = df.groupby("file_path")["file_mtime"].transform("max")
    return df[df["file_mtime"] == top].drop_duplicates(["file_path", "file_mtime", "line_no"])


def dialect(path: str):
    return (2, 3, "<", ">") if path.endswith(".lgc") else (3, 4, "{", "}")


def scan(line, iw, lw, start, end):
    """Returns (reason, fields); reason None when the line is well formed."""
    if line is None or line == "" or line[:1] != start:
        return "wrong_start", None
    out, i = {}, 1
    while i < len(line):
        if line[i] == end:
            return None, out
        if len(line) - i < iw + lw:
            return "no_end", None
        digits = line[i + iw:i + iw + lw]
        if not all(c in "0123456789" for c in digits):
            return "bad_length", None
        j = i + iw + lw + int(digits)
        if j > len(line):
            return "overrun", None
        out[line[i:i + iw]] = line[i + iw + lw:j]
        i = j
    return "no_end", None


def typed(text, kind):
    """(value, bad) under the lenient rules: missing or empty is None."""
    if text is None or text == "":
        return None, False
    if kind == "i":
        if INT.match(text) and -2**31 <= int(text) < 2**31:
            return int(text), False
        return None, True
    if kind == "f":
        return (float(np.float32(text)), False) if DEC.match(text) else (None, True)
    return text, False


def skaters(folder: str, section: str = "all_skaters") -> list[dict]:
    lines = newest(table(folder, "section_lines"))
    out = []
    for r in lines.itertuples():
        m = SECTION.match(r.file_path)
        if not m or m.group(4) != section:
            continue
        reason, fields = scan(r.value, *dialect(r.file_path))
        if reason:
            continue
        rec, bad = {}, False
        for name, fid, kind in SKATER_IDS:
            v, b = typed(fields.get(fid), kind)
            rec[name] = v
            bad = bad or b
        if bad:
            continue
        rec.update(file_path=r.file_path, line_no=r.line_no, league=m.group(1), team=m.group(2), season=int(m.group(3)))
        out.append(rec)
    return out


def fold(records: list[dict]) -> dict:
    by_key: dict[str, list] = {}
    for r in records:
        if r["goals"] is None or r["assists"] is None:
            continue
        by_key.setdefault(r["key"], []).append(r)
    won = {}
    for key, rs in by_key.items():
        rs.sort(key=lambda r: (r["season"], r["team"].encode("utf-8"), r["line_no"]))
        g, a, held = -1, -1, None
        for r in rs:
            if r["goals"] > g or r["assists"] > a:
                g, a, held = r["goals"], r["assists"], r
        if held is not None:
            won[key] = held
    return won


def framing_failures(folder: str) -> set:
    out = set()
    for t in ("season_lines", "section_lines"):
        df = table(folder, t).drop_duplicates(["file_path", "file_mtime", "line_no"])
        for r in df.itertuples():
            reason, _ = scan(r.value, *dialect(r.file_path))
            if reason:
                out.add((t, r.file_path, pd.Timestamp(r.file_mtime), r.line_no, reason))
    return out


def words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower()) if text else []
