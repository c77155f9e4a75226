"""Hard negatives for contrastive training: for each anchor, the nearest vectors of other labels that are not too near.

The search is exact.  Anchors of similar direction share one list of candidates: a candidate's length times the cosine of
the smallest angle that it can have with any of them bounds its score with all of them.  The list is sorted by that bound
once, and each anchor walks it until the bound rules out every candidate that is left.

Anchors and candidates are dealt into teams and blocks of bounded size, and each team meets each block in one task.  A task
returns the best few of its block for each anchor, of which a ranking over all blocks then keeps the first.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stackline.llm.saved import saved


@dataclass(frozen=True)
class Mining:
    """``positives`` nearest rows of an anchor's label, and ``negatives`` for each of them.

    A negative scores from ``low_percent`` to ``high_percent`` of the positive, both included.
    """

    positives: int = 5
    negatives: int = 10
    low_percent: int = 30
    high_percent: int = 90
    #: Scores are products of components counted in steps of 1 / ``levels``, so they are whole and ties are exact.
    levels: int = 256
    #: Anchors of a team, candidates of a block, and groups of similar anchors in a team.
    team: int = 2_048
    block: int = 16_384
    clusters: int = 32


class Vectors:
    """Rows ``id, label, vector`` as arrays."""

    def __init__(self, rows: pa.Table):
        self.ids, self.labels = (rows.column(c).to_numpy() for c in ("id", "label"))
        self.vectors = rows.column("vector").combine_chunks().flatten().to_numpy().reshape(len(self.ids), -1)
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        self.units = self.vectors / np.where(self.lengths > 0, self.lengths, 1)[:, None]


def similar(units: np.ndarray, clusters: int, rounds: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """The cluster of each row, and the clusters' centres of length 1 (k-means by angle)."""
    centres = units[np.linspace(0, len(units) - 1, min(clusters, len(units))).astype(int)]
    for _ in range(rounds):
        own = (units @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, units)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.where(length > 0, length, 1), centres)
    return (units @ centres.T).argmax(axis=1), centres


def shared_list(centre: np.ndarray, members: np.ndarray, rows: Vectors) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``rows`` by falling bound, and the bounds: no member of length 1 scores higher with that row."""
    widest = np.arccos(np.clip(members @ centre, -1, 1)).max()
    angle = np.arccos(np.clip(rows.units @ centre, -1, 1))
    bound = rows.lengths * (np.cos(np.maximum(angle - widest, 0)) + 1e-7)  # more than rounding can take away
    order = np.argsort(-bound, kind="stable")
    return order, bound[order]


def first_of(group: np.ndarray, scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` best in each group, by score, then by smaller id."""
    order = np.lexsort((ids, -scores, group))
    group = group[order]
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    rank = np.arange(len(group)) - np.repeat(starts, np.diff(np.append(starts, len(group))))
    return order[rank < most]


def walk(anchors: Vectors, low: np.ndarray, high: np.ndarray, rows: Vectors, same_label: bool, most: int, clusters: int, step: int = 2_048) -> tuple[np.ndarray, ...]:
    """``anchor, window, row, score`` of the ``most`` best rows for each anchor and window.

    Window ``w`` of anchor ``a`` admits scores from ``low[a, w]`` to ``high[a, w]``.
    """
    found: list[tuple[np.ndarray, ...]] = []
    own, centres = similar(anchors.units, clusters)
    for cluster in np.unique(own):
        members = np.flatnonzero(own == cluster)
        order, bounds = shared_list(centres[cluster], anchors.units[members], rows)
        floors = low[members].astype(float)  # a row must reach the floor of a window to matter there
        best = [(np.empty(0, int), np.empty(0), np.empty(0, int)) for _ in range(low.shape[1])]
        for at in range(0, len(order), step):
            open_ = np.flatnonzero(anchors.lengths[members] * bounds[at] >= floors.min(axis=1))
            if not len(open_):
                break  # certified: no member can gain from any row further down
            part, who = order[at : at + step], members[open_]
            scores = anchors.vectors[who] @ rows.vectors[part].T
            fits = (anchors.labels[who][:, None] == rows.labels[part]) == same_label
            fits &= anchors.ids[who][:, None] != rows.ids[part]
            for w, held in enumerate(best):
                good = fits & (scores >= floors[open_, w][:, None]) & (scores <= high[who, w][:, None])
                if len(part) > most:
                    reached = np.partition(np.where(good, scores, -np.inf), -most, axis=1)[:, -most]
                    good &= scores >= reached[:, None]
                a, r = np.nonzero(good)
                if not len(a):
                    continue
                group, score, place = (np.concatenate(x) for x in zip(held, (open_[a], scores[a, r], part[r]), strict=True))
                keep = first_of(group, score, rows.ids[place], most)
                best[w] = group, score, place = group[keep], score[keep], place[keep]
                full = np.flatnonzero(np.bincount(group, minlength=len(members)) == most)
                last = np.full(len(members), np.inf)
                np.minimum.at(last, group, score)
                floors[full, w] = np.maximum(floors[full, w], last[full])
        found += [(members[g], np.full(len(g), w), place, score) for w, (g, score, place) in enumerate(best)]
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _meet(anchors: DataFrame, rows: DataFrame, same_label: bool, most: int, mining: Mining) -> DataFrame:
    """``anchor_id, positive_id, positive_score, id, score``: each block's best for each of the anchors' ``windows``."""
    n_anchors, n_rows = anchors.count(), rows.count()
    deal = lambda side, n: F.pmod(F.xxhash64("id"), F.lit(max(1, math.ceil(n / side))))
    every = lambda side, n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(1, math.ceil(n / side)) - 1).cast("long")))
    keys = ["size", "team", "block"]
    left = anchors.withColumn("team", deal(mining.team, n_anchors)).withColumn("block", every(mining.block, n_rows))
    right = rows.withColumn("block", deal(mining.block, n_rows)).withColumn("team", every(mining.team, n_anchors))
    right = right.toDF(*right.columns)  # columns that both sides have from one table would reach the tasks once only

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        if not (left.num_rows and right.num_rows):
            return pa.table({k: [] for k in names}).cast(out)
        a, b, windows = Vectors(left), Vectors(right), left.column("windows").to_pylist()
        # Absent windows admit nothing.
        table = np.full((len(windows), max(map(len, windows)), 2), (np.inf, -np.inf))
        for i, own in enumerate(windows):
            for w, x in enumerate(own):
                table[i, w] = x["low"], x["high"]
        who, w, row, score = walk(a, table[..., 0], table[..., 1], b, same_label, most, mining.clusters)
        picked = [windows[i][j] for i, j in zip(who.tolist(), w.tolist(), strict=True)]
        columns = [a.ids[who], [x["id"] for x in picked], [x["score"] for x in picked], b.ids[row], score.astype(np.int64)]
        return pa.table(dict(zip(names, columns, strict=True)), schema=out)

    names = ["anchor_id", "positive_id", "positive_score", "id", "score"]
    out = pa.schema([(n, pa.int64()) for n in names])
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, ", ".join(f"{n} long" for n in names))


def _ranked(found: DataFrame, most: int, *group: str) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, is_anchor: Column, mining: Mining = Mining(), id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the rows of ``vectors`` where ``is_anchor``.

    An anchor's positives are the rows of its label that score highest with it; its negatives have other labels.  Ties go to
    the smaller id.  Ids and labels are whole numbers.  Rows without id, label or vector, or with a null or non-finite
    component, take no part, and vectors of different length never meet.  No row meets one of its own id; rows that repeat an
    id otherwise count each.  An anchor without positives or fitting negatives gives no row.  Scores are exact up to 2 ** 46.
    """
    steps = F.transform(vectors[vector_col], lambda x: F.floor(x.cast("double") * mining.levels).cast("double"))
    sound = F.forall(vectors[vector_col], lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    picked = vectors.where(sound & vectors[id_col].isNotNull() & vectors[label_col].isNotNull())
    columns = [vectors[id_col].cast("long").alias("id"), vectors[label_col].cast("long").alias("label"), steps.alias("vector"), F.size(vectors[vector_col]).alias("size")]
    rows = saved(picked.select(*columns, F.coalesce(is_anchor, F.lit(False)).alias("anchor")), "vectors")
    anchors, rows = rows.where("anchor").drop("anchor"), rows.drop("anchor")

    number = lambda x: F.lit(x).cast("double")
    window = lambda low, high, id_, score: F.struct(low.alias("low"), high.alias("high"), id_.alias("id"), score.alias("score"))
    nothing = F.lit(None).cast("long")
    anywhere = F.array(window(number("-inf"), number("inf"), nothing, nothing))
    near = _ranked(_meet(anchors.withColumn("windows", anywhere), rows, True, mining.positives, mining), mining.positives, "anchor_id")

    # Whole percents of whole scores: the limits are exact.
    low = F.ceil(F.col("score") * mining.low_percent / F.lit(100)).cast("double")
    high = F.floor(F.col("score") * mining.high_percent / F.lit(100)).cast("double")
    limits = saved(near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(window(low, high, F.col("id"), F.col("score"))).alias("windows")), "positives")
    far = _ranked(_meet(anchors.join(limits, "id"), rows, False, mining.negatives, mining), mining.negatives, "anchor_id", "positive_id")
    return far.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
