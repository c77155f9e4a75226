"""Near-duplicate texts: MinHash candidates, checked by sequential Bayesian verification.

Texts are sets of word runs (shingles); two are linked when their Jaccard similarity reaches a threshold.

1. One pass over the texts gives each its set's size, a 128-bit key of the whole set and its MinHash bands.
   Texts with equal sets are one node from here on, so thousands of copies cost no more than one.
2. Nodes that share a band are drawn together.  Only an edge to the smallest node of each band is made,
   never all pairs.  The number of bands follows from the threshold and the chance of a miss allowed.
3. Within each group so drawn together, signatures are compared batch by batch.  After each batch a pair is
   dropped once the posterior probability that it reaches the threshold falls below the allowed miss.  What is
   left is confirmed on the full sets.  Large groups are cut into tiles that go to different tasks.
4. The confirmed links give the components.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackline.llm.components import components
from stackline.llm.saved import saved
from stackline.llm.word_arrays import Words, mix, slices
from stackline.sources.tables import read_table


@dataclass(frozen=True)
class Similarity:
    """Link texts when 100 * shared shingles >= ``percent`` * all shingles of the two."""

    percent: int = 80
    words: int = 5
    #: Greatest chance to miss a pair that just reaches the threshold: by the bands, and again by the verification.
    miss: float = 1e-5
    rows_per_band: int = 7
    #: Texts and shingles that one side of a tile holds at most, but for a single longer text.
    tile_texts: int = 1_000
    tile_shingles: int = 1_000_000

    @property
    def bands(self) -> int:
        return math.ceil(math.log(self.miss) / math.log1p(-((self.percent / 100) ** self.rows_per_band)))

    @property
    def hashes(self) -> int:
        return self.bands * self.rows_per_band


def _families(n: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(7)
    flips, factors = rng.integers(0, 2**32, (2, n), dtype=np.uint32)
    return flips, factors | np.uint32(1)


def signatures(sets: list[np.ndarray], n: int) -> np.ndarray:
    """``n`` MinHash values for each (non-empty) set of 64-bit hashes."""
    out = np.empty((len(sets), n), np.uint32)
    flips, factors = _families(n)
    sizes = np.array([len(s) for s in sets])
    run = np.cumsum(sizes) // 50_000  # some 200 kB at a time stay in the processor's cache
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1), len(sets)]
    for a, b in zip(cuts, cuts[1:], strict=False):
        if a == b:
            continue
        values = (np.concatenate(sets[a:b]) >> np.uint64(32)).astype(np.uint32)
        at = np.concatenate([[0], np.cumsum(sizes[a : b - 1])])
        work = np.empty_like(values)
        for k in range(n):
            np.bitwise_xor(values, flips[k], out=work)
            np.multiply(work, factors[k], out=work)
            out[a:b, k] = np.minimum.reduceat(work, at)
    return out


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted hashes."""
    words = Words(texts)
    runs, place = words.shingles(size)
    cuts = np.searchsorted(place, words.first)
    return [np.unique(runs[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def _profile(docs: DataFrame, rule: Similarity) -> DataFrame:
    """``id, n_shingles, key_a, key_b, bands`` for each text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(part.column("text"), rule.words)
                sizes = np.array([len(s) for s in sets])
                some = np.flatnonzero(sizes)
                keys = np.zeros((2, len(sets)), np.uint64)
                bands = np.empty((0, rule.bands), np.uint64)
                if len(some):
                    full = [sets[i] for i in some]
                    keys[0, some] = [s.sum(dtype=np.uint64) for s in full]
                    keys[1, some] = [mix(s).sum(dtype=np.uint64) for s in full]
                    values = signatures(full, rule.hashes).reshape(len(full), rule.bands, rule.rows_per_band).astype(np.uint64)
                    odd = mix(np.arange(1, rule.rows_per_band + 1, dtype=np.uint64)) | np.uint64(1)
                    bands = mix((values * odd).sum(axis=2, dtype=np.uint64) + np.arange(rule.bands, dtype=np.uint64))
                at = np.concatenate([[0], np.cumsum(np.where(sizes > 0, rule.bands, 0))])
                lists = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(bands.reshape(-1).view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(sizes), *(pa.array(k.view(np.int64)) for k in keys), lists],
                    ["id", "n_shingles", "key_a", "key_b", "bands"],
                )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, n_shingles long, key_a long, key_b long, bands array<long>")


@lru_cache
def least_matches(percent: int, miss: float, hashes: int) -> tuple[int, ...]:
    """At place n: how many of n hashes must match, or else P(similarity >= threshold) < ``miss``.

    With a uniform prior the posterior after m matches of n is Beta(m + 1, n - m + 1), whose upper tail is
    the chance of at most m successes in n + 1 trials at the threshold.
    """
    t = percent / 100
    out = [0]
    for n in range(1, hashes + 1):
        tail, m = 0.0, 0
        while m <= n:
            tail += math.exp(math.lgamma(n + 2) - math.lgamma(m + 1) - math.lgamma(n + 2 - m) + m * math.log(t) + (n + 1 - m) * math.log1p(-t)) if t < 1 else float(m == n)
            if tail >= miss:
                break
            m += 1
        out.append(m)
    return tuple(out)


def _likely_pairs(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, signed: np.ndarray, rule: Similarity) -> np.ndarray:
    """Pairs (one of ``left``, one of ``right``) that survive every batch of hashes, most similar first."""
    need, step, found = least_matches(rule.percent, rule.miss, rule.hashes), 32, []
    for a in range(0, len(left), 128):
        rows = left[a : a + 128]
        p, q = np.nonzero((rows[:, None] < right) if left is right else np.ones((len(rows), len(right)), bool))
        p, q = rows[p], right[q]
        fits = 100 * np.minimum(sizes[p], sizes[q]) >= rule.percent * np.maximum(sizes[p], sizes[q])
        p, q = p[fits], q[fits]
        same = np.zeros(len(p), np.int64)
        for b in range(0, rule.hashes, step):
            c = min(b + step, rule.hashes)
            same += (signed[p, b:c] == signed[q, b:c]).sum(axis=1)
            on = same >= need[c]
            p, q, same = p[on], q[on], same[on]
        found.append(np.stack([same, p, q], axis=1))
    pairs = np.concatenate(found) if found else np.empty((0, 3), np.int64)
    return pairs[np.argsort(-pairs[:, 0], kind="stable"), 1:]


def _linked(ids: list, side: np.ndarray, sets: list[np.ndarray], signed: np.ndarray, rule: Similarity) -> list[tuple]:
    """A spanning set of the confirmed links of one tile: each text with the smallest that it reaches here."""
    root = list(range(len(ids)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    sizes = np.array([len(s) for s in sets])
    every = np.arange(len(ids))
    left, right = (every, every) if len(np.unique(side)) < 2 else (every[side == side.min()], every[side == side.max()])
    for p, q in _likely_pairs(left, right, sizes, signed, rule).tolist():
        a, b = top(p), top(q)
        if a != b:
            both = len(np.intersect1d(sets[p], sets[q], assume_unique=True))
            if 100 * both >= rule.percent * (len(sets[p]) + len(sets[q]) - both):
                a, b = (a, b) if ids[a] <= ids[b] else (b, a)
                root[b] = a
    return [(ids[i], ids[top(i)]) for i in range(len(ids)) if top(i) != i]


def _confirm(tiles: DataFrame, kind: str, rule: Similarity) -> DataFrame:
    """Links ``a, b`` within each tile; the rows of a tile follow each other."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []

        def links() -> Iterator[pa.RecordBatch]:
            if len(held) > 1:
                found = _linked(
                    [r["id"] for r in held],
                    np.array([r["side"] for r in held]),
                    [np.frombuffer(r["shingles"], np.uint64) for r in held],
                    np.stack([np.frombuffer(r["signature"], np.uint32) for r in held]),
                    rule,
                )
                if found:
                    yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in found], schema)

        schema = None
        for batch in batches:
            schema = schema or pa.schema([("a", batch.schema.field("id").type), ("b", batch.schema.field("id").type)])
            for at in range(0, batch.num_rows, 500):
                for row in batch.slice(at, 500).to_pylist():
                    if held and row["tile"] != held[0]["tile"]:
                        yield from links()
                        held = []
                    held.append(row)
        yield from links()

    return tiles.mapInArrow(run, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, rule: Similarity = Similarity(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_shingles, component_id, kept`` for each row of ``docs``; other columns are not read.

    ``component_id`` is the smallest id reachable over links, and ``kept`` marks the row with that id.  Words are
    split at ASCII white space with A-Z in lower case.  A text of fewer words than a shingle is one shingle; null
    and empty texts have none, link with nothing and are kept.  Rows without an id join the group of an equal text.
    """
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    profile = saved(_profile(texts, rule), "text_profile")
    key = ["key_a", "key_b", "n_shingles"]
    nodes = saved(profile.where("n_shingles > 0").groupBy(key).agg(F.min("id").alias("node"), F.first("bands").alias("bands")), "text_nodes")

    drawn = nodes.select("node", F.explode("bands").alias("band"))
    shared = drawn.groupBy("band").agg(F.min("node").alias("a"), F.max("node").alias("most")).where("a < most").select("band", "a")
    groups = components(drawn.join(shared, "band").select("a", F.col("node").alias("b")))

    groups = groups.join(nodes.select("node", "n_shingles"), "node")
    cut = groups.groupBy("component").agg(F.greatest(F.ceil(F.count("*") / rule.tile_texts), F.ceil(F.sum("n_shingles") / rule.tile_shingles)).alias("parts"))
    members = groups.join(cut, "component").select(F.col("node").alias("id"), "component", "parts")
    links = _confirm(_tiles(texts.join(members, "id"), kind, rule), kind, rule)
    found = components(links)

    named = profile.join(nodes.select(*key, "node"), key, "left").join(found, "node", "left")
    component = F.coalesce("component", "node", "id")
    return named.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))


def _tiles(texts: DataFrame, kind: str, rule: Similarity) -> DataFrame:
    """``tile, side, id, shingles, signature``: a group of several parts has a tile for each pair of parts."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(part.column("text"), rule.words)
                part = part.filter(pa.array([len(s) > 0 for s in sets]))
                sets = [s for s in sets if len(s)]
                if sets:
                    signed = signatures(sets, rule.hashes)
                    yield pa.RecordBatch.from_arrays(
                        [*(part.column(c) for c in ("id", "component", "parts")), pa.array([s.tobytes() for s in sets], pa.binary()), pa.array([s.tobytes() for s in signed], pa.binary())],
                        ["id", "component", "parts", "shingles", "signature"],
                    )

    sets = texts.select("id", "component", "parts", "text").mapInArrow(run, f"id {kind}, component {kind}, parts long, shingles binary, signature binary")
    own = F.pmod(F.xxhash64("id"), F.col("parts")).alias("side")
    sided = sets.select("*", own)
    other = sided.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
    tile = F.concat_ws(":", "component", F.least("side", "other"), F.greatest("side", "other"))
    return other.select(tile.alias("tile"), "side", "id", "shingles", "signature").repartition("tile").sortWithinPartitions("tile")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their five-word runs."""
    return near_duplicates(read_table(spark, folder, "documents"), Similarity(percent=85))


def keep_one_of_each(docs: DataFrame, rule: Similarity = Similarity(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the row of the smallest id of each group of near-duplicates; rows with one id count as one.

    Rows without an id stay: nothing tells which of them a group has kept.
    """
    found = near_duplicates(docs.where(docs[id_col].isNotNull()), rule, id_col, text_col)
    kept = docs.join(found.where("kept").select(id_col), id_col, "left_semi").dropDuplicates([id_col])
    return kept.unionByName(docs.where(docs[id_col].isNull()))
