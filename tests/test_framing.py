"""Stacked-record framing: hand-written vectors and seeded round trips, for both decoders."""

import random
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stackline.functions.framing import LEGACY, MPAC, Dialect, decode, decode_batch
from tests.plain_framing import decode_expr, walk_record

# Made-up stacked lines, several deliberately broken, with the expected decoding.
VECTORS = [
    ("{0010002ab00200017}", "ok", {"001": "ab", "002": "7"}),
    ("{002000170010002ab}", "ok", {"001": "ab", "002": "7"}),
    ("{}", "ok", {}),
    ("{0010003a}b}", "ok", {"001": "a}b"}),
    ("{00100080020001x}", "ok", {"001": "0020001x"}),
    ("{0010001a0010001b}", "ok", {"001": "b"}),
    ("{0010000}", "ok", {"001": ""}),
    ("{0010001a}junk", "ok", {"001": "a"}),
    ("{0010001a}\r", "ok", {"001": "a"}),
    ("{0010003Zoë}", "ok", {"001": "Zoë"}),
    ("0010001a}", "wrong_start", None),
    ("", "wrong_start", None),
    (None, "wrong_start", None),
    ("﻿{0010001a}", "wrong_start", None),
    (" {0010001a}", "wrong_start", None),
    ("{001xxxxa}", "bad_length", None),
    ("{001-007}", "bad_length", None),
    ("{0010009ab}", "overrun", None),
    ("{0010001a", "no_end", None),
    ("{001", "no_end", None),
]


@pytest.mark.parametrize("line,status,fields", VECTORS)
def test_walk_record(line, status, fields):
    assert walk_record(line, 3, 4, "{", "}") == (status, fields)


def test_both_decoders_agree_on_vectors(spark):
    df = spark.createDataFrame([(v[0],) for v in VECTORS], "value string")
    rows = df.select(decode(F.col("value"), MPAC).alias("a"), decode_expr(F.col("value"), MPAC).alias("b")).collect()
    for (line, status, fields), row in zip(VECTORS, rows):
        assert row["a"]["status"] == status, line
        assert row["b"]["status"] == status, line
        assert (row["a"]["fields"] or None) == (fields if fields else None) or fields == {}, line
        assert dict(row["a"]["fields"] or {}) == dict(fields or {})
        assert dict(row["b"]["fields"] or {}) == dict(fields or {})


def _encode(fields, d: Dialect) -> str:
    parts = [d.start]
    for k, v in fields:
        parts.append(k + str(len(v)).zfill(d.length_width) + v)
    parts.append(d.end)
    return "".join(parts)


def test_seeded_round_trip(spark):
    # Random records, made up for the test, encoded in three dialects.
    rng = random.Random(7)
    alphabet = "ab}{<>0123456789 .-éø"
    rows = []
    for _ in range(300):
        d = rng.choice([MPAC, LEGACY, Dialect(4, 2, "[", "]")])
        n = rng.randint(0, 12)
        ids = [str(rng.randint(1, 15)).zfill(d.id_width) for _ in range(n)]
        fields = [(i, "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 9)))) for i in ids]
        expected = {}
        for k, v in fields:
            expected[k] = v
        rows.append((_encode(fields, d) + rng.choice(["", "junk", "\r"]), d.id_width, d.length_width, d.start, d.end, expected))
    df = spark.createDataFrame([r[:5] for r in rows], "value string, iw int, lw int, s string, e string")
    from stackline.functions.framing import DialectColumns

    dc = DialectColumns(F.col("iw"), F.col("lw"), F.col("s"), F.col("e"))
    got = df.select(decode(F.col("value"), dc).alias("a"), decode_expr(F.col("value"), dc).alias("b")).collect()
    for r, g in zip(rows, got):
        assert g["a"]["status"] == "ok" and g["b"]["status"] == "ok"
        assert dict(g["a"]["fields"]) == r[5]
        assert dict(g["b"]["fields"]) == r[5]


def test_damaged_lines_equal_a_plain_walk(spark):
    # Made-up records with single characters changed, dropped or added.
    rng = random.Random(21)
    lines = []
    for _ in range(3_000):
        text = list(_encode([(f"{rng.randint(1, 9):03}", "é1{}x"[: rng.randint(0, 5)]) for _ in range(rng.randint(0, 6))], MPAC))
        for _ in range(rng.randint(0, 2)):
            text[rng.randrange(len(text))] = rng.choice(["", "0", "9", "{", "}", "é", "x", "٣"])
        lines.append("".join(text))
    df = spark.createDataFrame([(line,) for line in lines], "value string")
    got = [(r["value"], r["f"]["status"], r["f"]["fields"]) for r in df.select("value", decode(F.col("value"), MPAC).alias("f")).collect()]
    assert got == [(line, *walk_record(line, 3, 4, "{", "}")) for line in lines]
    assert {status for _, status, _ in got} == {"ok", "wrong_start", "no_end", "bad_length", "overrun"}


def test_decoder_keeping_ids_checks_the_whole_line(spark):
    df = spark.createDataFrame([(v[0],) for v in VECTORS], "value string")
    rows = df.select(decode(F.col("value"), MPAC, ["001"]).alias("a")).collect()
    for (line, status, fields), row in zip(VECTORS, rows):
        assert row["a"]["status"] == status, line
        assert dict(row["a"]["fields"] or {}) == {k: v for k, v in (fields or {}).items() if k == "001"}


def test_decoding_memory_is_that_of_a_slice():
    line = _encode([(f"{i:03}", "x") for i in range(30)], MPAC)
    peaks = []
    for n in (2_000, 16_000):
        lines = pa.array([line] * n)
        kinds = pa.table({k: [v] * n for k, v in vars(MPAC).items()})
        tracemalloc.start()
        found = decode_batch(lines, kinds)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert len(found) == n and found[n - 1].as_py() == found[0].as_py()
    assert peaks[1] < 2 * peaks[0]
