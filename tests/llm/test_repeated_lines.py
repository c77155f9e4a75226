"""Shared lines against a plain version, on small made-up texts."""

import collections
import hashlib
import random
import string

from pyspark.sql import functions as F

from stackline.llm import repeated_lines

SPACES = " \t\n\x0b\x0c\r"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def made_texts():
    rng = random.Random(11)
    lines = ["All rights reserved", " all rights RESERVED\t", "short", "éÉ one line with accents", "ÉÉ one line with accents", "", "x" * 10, "x" * 9, "another shared line\r", "\x0banother shared line"]
    texts = ["\n".join(rng.choices(lines + [f"own line number {i}"] * 4, k=rng.randint(1, 12))) for i in range(60)]
    return [*texts, None, "", "\n", "\n\n", "All rights reserved", "a\x1call rights reserved", *texts[:5], "\n".join(["All rights reserved", "kept in between"] * 5_000)]


def plain(rows, least=2):
    """``rows`` are (id, text) pairs; rows that share an id are one document."""
    key = lambda line: line.strip(SPACES).translate(LOWER)
    holders = collections.defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if i is not None and len(key(line)) >= 10:
                holders[key(line)].add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        stay = [x for x in lines if i is None or len(holders[key(x)]) < least or i == min(holders[key(x)])]
        out.append((i, len(lines), len(lines) - len(stay), "\n".join(stay)))
    return sorted(out, key=str)


def test_shared_lines_equal_a_plain_version(spark):
    rows = [*enumerate(made_texts()), (3, "All rights reserved\nsecond text of one id"), (0, made_texts()[0]), (None, "All rights reserved"), (None, None)]
    # The other columns clash with names that the operator uses.
    docs = spark.createDataFrame([(i, t, "x", 1, 2) for i, t in rows], "doc_id long, text string, row string, id int, n_lines int")
    for least in (2, 4):
        found = repeated_lines.without_shared_lines(docs, least_documents=least)
        got = found.select("row.doc_id", "n_lines", "n_dropped", F.coalesce("text", F.lit(""))).collect()
        assert sorted(map(tuple, got), key=str) == plain(rows, least)
    kept = repeated_lines.drop_shared_lines(docs)
    assert kept.columns == docs.columns
    assert sorted((r["text"] for r in kept.collect()), key=str) == sorted((t if t is None else new for t, new in by_row(rows)), key=str)


def by_row(rows):
    new = collections.defaultdict(list)
    for i, _, _, text in plain(rows):
        new[i].append(text)
    nulls = [(None, None) for _, t in rows if t is None]
    texts = [x for i in new for x in new[i]]
    for _, t in rows:
        if t is None:
            texts.remove("")
    return nulls + [("", x) for x in texts]


def test_registered_digests(spark, tmp_path):
    texts = made_texts()
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = sorted(map(tuple, repeated_lines.document_lines(spark, str(tmp_path)).collect()))
    assert got == sorted((i, n, d, hashlib.sha256(t.encode()).hexdigest()) for i, n, d, t in plain(list(enumerate(texts))))


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_lines.drop_shared_lines(empty).count() == 0
