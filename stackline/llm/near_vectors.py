"""Near-duplicate embeddings: all pairs compared in 8-bit tiles, exactly where it matters.

Vectors are scaled to length 1 and rounded to 8-bit whole numbers, each with its own step and its own exact rounding
error.  The product of two rounded vectors lies within a bound, known from both errors, of their cosine.  Only pairs
that may reach the threshold within that bound are computed again in double precision, so the result is exact.

Blocks of vectors meet in tiles, one task each.  A tile returns one row for each vector with a link, never the pairs:
how many links it has there and the smallest vector that it reaches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackline.llm.components import components
from stackline.llm.saved import saved
from stackline.sources.tables import read_table

#: Vectors of a block, about.
BLOCK = 4_096


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whole numbers from -127 to 127 for rows of length 1, the step of each row, and a bound of its rounding error."""
    step = np.abs(unit).max(axis=1) / 127
    whole = np.rint(unit / step[:, None])
    return whole.astype(np.int8), step, np.linalg.norm(unit - whole * step[:, None], axis=1) + 1e-12


def linked(left: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """Which rows of length 1 have a cosine of at least ``least``, as a matrix."""
    (a, step_a, off_a), (b, step_b, off_b) = quantise(left), quantise(right)
    # |cosine - product| <= off_a * |rounded b| + off_b, and |rounded b| <= 1 + off_b.  With the largest off_b, each row
    # of a has one limit, which rules out most pairs; the others meet their own bound.  The 1e-6 also covers the rounding
    # of steps and limits to 32 bits.
    off = off_b.max(initial=0)
    limit = (least - 1e-6 - off_a * (1 + off) - off) / step_a
    # 32-bit floats hold the sums of products exactly: 127 * 127 * 1,000 components stay below 2 ** 24.
    kind = np.float32 if b.shape[1] <= 1_000 else np.float64
    b, step_b, limit = b.astype(kind).T, step_b.astype(kind), limit.astype(kind)
    out = np.zeros((len(left), len(right)), bool)
    for i in range(0, len(left), 512):
        rows = slice(i, i + 512)
        product = a[rows].astype(kind) @ b
        product *= step_b
        possible = product >= limit[rows, None]
        p, q = np.flatnonzero(possible.any(axis=1)), np.flatnonzero(possible.any(axis=0))
        possible = product[np.ix_(p, q)] * step_a[i + p, None] + off_a[i + p, None] * (1 + off_b[q]) + off_b[q] >= least - 1e-6
        p, q = p[possible.any(axis=1)], q[possible.any(axis=0)]
        if len(p):
            out[np.ix_(i + p, q)] = left[i + p] @ right[q].T >= least
    return out


def _reach(links: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row (ids ``a``) and column (ids ``b``) reaches over ``links``."""
    most = np.iinfo(np.int64).max
    while True:
        a_new = np.minimum(a, np.where(links, b, most).min(axis=1))
        b_new = np.minimum(b, np.where(links, a_new[:, None], most).min(axis=0))
        if (a_new == a).all() and (b_new == b).all():
            return a, b
        a, b = a_new, b_new


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each list of vectors as one row of bytes: ids, then components."""
    for batch in batches:
        for row in range(batch.num_rows):
            held = batch.column("vectors")[row].values
            ids, vectors = held.field("id").to_numpy(zero_copy_only=False), held.field("vector").flatten().to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_pydict({"size": [batch.column("size")[row].as_py()], "block": [batch.column("block")[row].as_py()], "ids": [ids.tobytes()], "vectors": [vectors.tobytes()]})


def near_vectors(vectors: DataFrame, least: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding", block: int = BLOCK) -> DataFrame:
    """``id_col, n_links, component_id, kept`` for each row: links are cosines of at least ``least`` (above 0).

    Ids are whole numbers.  Null and zero vectors, and those with null or non-finite components, link with nothing, nor do
    vectors of different length.  A row without an id links with nothing and is kept; repeated rows link with each other
    and share one component, which the id names, so each of them is kept or none.
    """
    vector = F.col("vector")
    rows = vectors.select(vectors[id_col].cast("long").alias("id"), vectors[vector_col].cast("array<double>").alias("vector"))
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    usable = rows.where("id is not null").where(sound).withColumn("size", F.size(vector).cast("long"))

    counts = usable.groupBy("size").agg(F.greatest(F.ceil(F.count("*") / block), F.lit(1)).alias("parts"))
    placed = usable.join(F.broadcast(counts), "size").withColumn("block", F.pmod(F.xxhash64("id", "vector"), "parts"))
    lists = placed.groupBy("size", "parts", "block").agg(F.collect_list(F.struct("id", "vector")).alias("vectors"))
    packed = saved(lists.select("size", "block", "vectors").mapInArrow(_blocks, "size long, block long, ids binary, vectors binary"), "vector_blocks")

    # Block i meets every block: tile "i, j" gets both, and tile "i, i" gets one.
    other = packed.join(F.broadcast(counts), "size").withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    tile = F.concat_ws(":", "size", F.least("block", "other"), F.greatest("block", "other"))
    tiles = other.select(tile.alias("tile"), "size", "ids", "vectors")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[str, np.ndarray, np.ndarray]] = []
        for batch in batches:
            for k in range(batch.num_rows):
                name, size, ids, raw = (batch.column(c)[k].as_py() for c in ("tile", "size", "ids", "vectors"))
                held = [x for x in held if x[0] == name]
                data = np.frombuffer(raw, np.float64).reshape(-1, size)
                data = data / np.abs(data).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
                held.append((name, np.frombuffer(ids, np.int64), data / np.linalg.norm(data, axis=1, keepdims=True)))
                _, i, j = name.split(":")
                if len(held) == 2 or i == j:
                    yield from found(held[0], held[-1], i == j)

    def found(left: tuple, right: tuple, same: bool) -> Iterator[pa.RecordBatch]:
        links = linked(left[2], right[2], least)
        if same:
            np.fill_diagonal(links, False)
        p, q = np.flatnonzero(links.any(axis=1)), np.flatnonzero(links.any(axis=0))
        links, a, b = links[np.ix_(p, q)], left[1][p], right[1][q]
        if len(a):
            low_a, low_b = _reach(links, a, b)
            yield pa.RecordBatch.from_pydict({"id": a, "n": links.sum(axis=1), "low": low_a})
            if not same:
                yield pa.RecordBatch.from_pydict({"id": b, "n": links.sum(axis=0), "low": low_b})

    links = saved(tiles.repartition("tile").sortWithinPartitions("tile").mapInArrow(compare, "id long, n long, low long"), "vector_links")
    groups = components(links.select(F.col("id").alias("a"), F.col("low").alias("b")))
    # Rows with the same id and vector each counted their own links under one id.
    n_links = links.groupBy("id").agg(F.sum("n").alias("n_links"))
    copies = usable.groupBy("id").agg(F.count("*").alias("copies")).where("copies > 1")
    out = rows.select("id").join(n_links, "id", "left").join(copies, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
    component = F.coalesce("component", "id")
    n = F.coalesce((F.col("n_links") / F.coalesce("copies", F.lit(1))).cast("long"), F.lit(0).cast("long"))
    return out.select(F.col("id").alias(id_col), n.alias("n_links"), component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95."""
    return near_vectors(read_table(spark, folder, "embeddings"))
