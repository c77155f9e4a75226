"""Parameters carried in file paths, and glob matching of paths.

Raw files name what their records do not hold:

* team seasons: ``<league>/<year>-season.<ext>``;
* team sections: ``<league>/<team>-<season>-<section>.<ext>``, where the team
  is everything between the first ``/`` and ``-<season>-`` and may hold spaces,
  dots, apostrophes and non-ASCII letters;
* call records: ``calls/<state>/<county>/<yyyy-mm>.csv``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEASON_FILE = r"^([^/]*)/([0-9]{4})-season\.([A-Za-z]+)$"
SECTION_FILE = r"^([^/]*)/(.*)-([0-9]{4})-([^-/]*)\.([A-Za-z]+)$"
CALL_FILE = r"^calls/([^/]*)/([^/]*)/([^/]*)\.csv$"


def _group(path: Column, pattern: str, idx: int) -> Column:
    return F.when(path.rlike(pattern), F.regexp_extract(path, pattern, idx))


def season_file_parts(path: Column) -> dict[str, Column]:
    return {
        "league": _group(path, SEASON_FILE, 1),
        "season": _group(path, SEASON_FILE, 2).cast("int"),
    }


def section_file_parts(path: Column) -> dict[str, Column]:
    return {
        "league": _group(path, SECTION_FILE, 1),
        "team": _group(path, SECTION_FILE, 2),
        "season": _group(path, SECTION_FILE, 3).cast("int"),
        "section": _group(path, SECTION_FILE, 4),
    }


def call_file_parts(path: Column) -> dict[str, Column]:
    return {"state": _group(path, CALL_FILE, 1), "county": _group(path, CALL_FILE, 2)}


def glob_regex(glob: Column) -> Column:
    """A Java regular expression for a path glob whose ``*`` matches anything but ``/``."""
    quoted = F.concat(F.lit("^\\Q"), F.replace(glob, F.lit("*"), F.lit("\\E[^/]*\\Q")), F.lit("\\E$"))
    return quoted


def glob_directory(glob: Column) -> Column:
    """The directory part of a glob when it holds no wildcard, else NULL.

    Since ``*`` never matches ``/``, a file matched by such a glob lives in
    exactly that directory, which makes the directory an equi-join key.
    """
    directory = F.regexp_extract(glob, r"^(.*)/[^/]*$", 1)
    return F.when(~directory.contains("*"), directory)


def directory_of(path: Column) -> Column:
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def slash_count(path: Column) -> Column:
    return F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit("")))
