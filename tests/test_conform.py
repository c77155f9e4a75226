"""Applying a spec: strict and lenient typing, rejects, and the not-null guard."""

import pytest

from stackline.sources.tables import read_table
from stackline.operators.conform import conform, enforce_not_null
from stackline.sources.specs import SpecColumn


def _cols():
    return [
        SpecColumn("", 1, "season", "int", False, "param", "year"),
        SpecColumn("", 2, "name", "string", False, "field_id", "001"),
        SpecColumn("", 3, "goals", "int", True, "field_id", "002"),
        SpecColumn("", 4, "pct", "float", True, "field_id", "003"),
    ]


def _df(spark):
    # Made-up decoded records: one clean, one with bad numbers, two with missing ids.
    rows = [
        (1, {"001": "a", "002": "3", "003": ".5"}),
        (2, {"001": "b", "002": "", "003": "1f"}),
        (3, {"002": "4"}),
        (4, {"001": "", "002": "x"}),
    ]
    return spark.createDataFrame(rows, "line_no int, fields map<string,string>")


def test_strict_rejects_missing_ids_first_then_bad_numbers(spark):
    from pyspark.sql import functions as F

    out = conform(_df(spark), _cols(), strict=True, params={"year": F.lit(2001)}, keep=["line_no"])
    got = {r["line_no"]: (r["reject"], r["reject_detail"]) for r in out.collect()}
    assert got == {1: (None, None), 2: ("bad_number", "goals"), 3: ("missing_id", "001"), 4: ("missing_id", "003")}


def test_lenient_treats_missing_and_empty_as_null(spark):
    from pyspark.sql import functions as F

    out = conform(_df(spark), _cols(), strict=False, params={"year": F.lit(2001)}, keep=["line_no"])
    got = {r["line_no"]: (r["name"], r["goals"], r["reject"]) for r in out.collect()}
    assert got == {1: ("a", 3, None), 2: ("b", None, "bad_number"), 3: (None, 4, None), 4: (None, None, "bad_number")}


def test_not_null_guard_fails_the_job(spark):
    from pyspark.sql import functions as F

    out = conform(_df(spark), _cols(), strict=False, params={"year": F.lit(2001)}, keep=["line_no"])
    ok = enforce_not_null(out.where("line_no = 1"), _cols())
    assert ok.count() == 1 and ok.first()["name"] == "a"
    with pytest.raises(Exception, match="NULL in non-nullable column name"):
        enforce_not_null(out.where("line_no = 3"), _cols()).select("name").collect()


def test_one_spec_is_read_like_a_table_of_specs(spark, odd):
    from stackline.sources.specs import load_spec, spec_columns, spec_parsers

    table = read_table(spark, odd, "layout_specs")
    columns = [tuple(r) for r in spec_columns(table).collect()]
    for p in spec_parsers(table).collect():
        spec = load_spec(spark, odd, p["spec_path"])
        found = [(spec.spec_path, c.section, c.position, c.name, c.data_type, c.nullable, c.source_kind, c.source) for c in spec.columns]
        assert found == sorted((c for c in columns if c[0] == spec.spec_path), key=lambda c: (c[1], c[2]))
        dialect = spec.dialect and (spec.dialect.id_width, spec.dialect.length_width, spec.dialect.start, spec.dialect.end)
        assert (spec.format, dialect) == (p["format"], tuple(p[2:6]) if p["format"] == "stacked" else None)
