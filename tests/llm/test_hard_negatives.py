"""Hard negatives against a plain search, on small made-up vectors."""

import math

import numpy as np
from pyspark.sql import functions as F

from stackline.llm.hard_negatives import Mining, hard_negatives


def plain(rows, is_anchor):
    sound = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, label, v in sound:
        if not is_anchor(a):
            continue
        scored = [(-sum(p * q for p, q in zip(v, u, strict=True)), i, other) for i, other, u in sound if i != a and len(u) == len(v)]
        for minus, p, _ in sorted(x for x in scored if x[2] == label)[:5]:
            fitting = sorted((s, i) for s, i, other in scored if other != label and -30 * minus <= -100 * s <= -90 * minus)
            out += [(a, p, k, i, -minus, -s) for k, (s, i) in enumerate(fitting[:10], 1)]
    return sorted(out)


def test_equals_a_plain_search(spark):
    rng = np.random.default_rng(4)
    # Few distinct directions and coarse components give many ties.
    base = rng.normal(size=(12, 6))
    vectors = np.round((base[rng.integers(0, 12, 400)] + rng.normal(scale=0.4, size=(400, 6))) * 4) / 16
    rows = [(i, int(i % 3), v) for i, v in enumerate(vectors.tolist())]
    rows += [(400, None, [0.1] * 6), (401, 1, None), (402, 1, [0.1] * 5 + [None]), (403, 1, [math.nan] * 6), (404, 1, [math.inf] * 6)]
    rows += [(None, 1, [0.1] * 6), (410, 1, [0.0] * 6), (420, 1, [0.5, 0.5]), (421, 1, [0.5, 0.4]), (422, 2, [0.3, 0.3]), (430, 7, [0.2] * 6)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, label int, embedding array<double>, team int, id string")
    for mining in (Mining(), Mining(team=16, block=64, clusters=5)):
        got = hard_negatives(docs, F.col("vec_id") % 10 == 0, mining)
        assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
        assert sorted(map(tuple, got.collect())) == plain(rows, lambda i: i % 10 == 0)


def test_no_rows(spark):
    empty = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard_negatives(empty, F.col("vec_id") > 0).count() == 0
