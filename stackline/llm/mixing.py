"""Mixing sources to target weights by entropy balancing.

How often should each document be taken, so that every source supplies its target number of words and the
documents are otherwise disturbed as little as possible?  Minimising the Kullback-Leibler divergence of the rates
from 1 under one word constraint for each source gives rates of the form exp(lambda * size), stopped at the most
copies allowed, with one multiplier lambda a source.  The multipliers maximise a concave dual, which Newton steps
solve for all sources at once.  Rates depend on source and size alone, so the iterations run over the counts of
documents by source and size, never over the documents.

Whole copies then follow from running sums of the rates, and a source's remaining gap is closed in the sizes that
fit it best.  Everything is a DataFrame operation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stackline.llm.saved import saved
from stackline.sources.tables import read_table


@dataclass(frozen=True)
class Mix:
    """Sources in code point order (null last) weigh ``weights``, repeating, and share ``share`` times all words."""

    weights: tuple[float, ...] = (5, 2, 1)
    share: float = 1.5
    most_copies: int = 2
    #: Relative gap at which a multiplier counts as solved, and the most Newton steps.
    tolerance: float = 1e-6
    steps: int = 60
    #: Documents of one source and size that are numbered together; more are split.
    rank_rows: int = 10_000


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, mix: Mix) -> DataFrame:
    """Add ``target`` to ``source, source_size``: the weighted share, stopped at ``most_copies`` times the size.

    What sources cannot take is shared again by weight, which raises all others to one common level a unit of
    weight.  Sorted by the level at which each source stops, that level is the first that its source can bear.
    The windows have no partition: they run over one row for each source.
    """
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*(F.lit(float(w)) for w in mix.weights))
    weighed = sources.withColumn("weight", F.get(weights, order % len(mix.weights))).withColumn("cap", F.col("source_size") * float(mix.most_copies))
    stops = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = stops.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    stopped = F.coalesce(F.sum("cap").over(stops.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(stops.rowsBetween(0, Window.unboundedFollowing))
    level = (mix.share * F.sum("source_size").over(everything) - stopped) / left
    levels = weighed.withColumn("level", level)
    common = F.first(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level")), ignorenulls=True).over(everything)
    return levels.withColumn("target", F.coalesce(F.least("cap", common * F.col("weight")), "cap")).drop("weight", "cap", "level")


def _rate(mix: Mix) -> Column:
    """How often a document of ``size`` words is taken; empty documents keep rate 1."""
    tilted = F.exp(F.least(F.col("tilt") * F.col("size") / F.col("mean"), F.lit(50.0)))
    return F.when(F.col("size") == 0, 1.0).otherwise(F.least(tilted, F.lit(float(mix.most_copies))))


def solve_tilts(cells: DataFrame, targets: DataFrame, mix: Mix) -> DataFrame:
    """Add each source's multiplier ``tilt`` (for sizes in units of the source's ``mean``) to ``targets``.

    Newton steps that leave the interval known to hold the solution are replaced by halving it.
    """
    shape = cells.where("size > 0").groupBy("source").agg((F.sum(F.col("n") * F.col("size")) / F.sum("n")).alias("mean"), F.min("size").alias("least"))
    # At this tilt even the shortest document is taken as often as allowed.
    full = F.log(F.lit(float(mix.most_copies))) * F.col("mean") / F.col("least")
    state = _with_source(targets, shape).select(*targets.columns, F.coalesce("mean", F.lit(1.0)).alias("mean"), (full + 1e-9).alias("high"))
    stuck = F.col("target") >= F.col("source_size") * (mix.most_copies - 1e-9)
    state = state.withColumn("tilt", F.when(stuck, F.coalesce("high", F.lit(0.0))).otherwise(0.0)).withColumn("low", F.lit(-1e6)).withColumn("solved", stuck)
    for _ in range(mix.steps):
        state = saved(state, "tilts")
        if state.where("not solved").isEmpty():
            break
        words = F.col("n") * F.col("size")
        slope = F.when(_rate(mix) < mix.most_copies, words * F.col("size") / F.col("mean") * _rate(mix)).otherwise(0.0)
        sums = _with_source(cells, state.where("not solved").select("source", "tilt", "mean")).where("tilt is not null")
        sums = sums.groupBy("source").agg(F.sum(words * _rate(mix)).alias("taken"), F.sum(slope).alias("slope"))
        gap = F.col("taken") - F.col("target")
        moved = _with_source(state, sums).withColumn("gap", gap).withColumn("low", F.when(gap < 0, F.col("tilt")).otherwise(F.col("low"))).withColumn("high", F.when(gap > 0, F.col("tilt")).otherwise(F.col("high")))
        newton = F.when(F.col("slope") > 0, F.col("tilt") - F.col("gap") / F.col("slope"))
        inside = newton.isNotNull() & (newton > F.col("low")) & (newton < F.col("high"))
        done = F.abs("gap") <= mix.tolerance * F.col("target")
        step = F.when(F.col("solved") | done, F.col("tilt")).when(inside, newton).otherwise((F.col("low") + F.col("high")) / 2)
        state = moved.select(*targets.columns, "mean", "high", step.alias("tilt"), "low", (F.col("solved") | done).alias("solved"))
    return state


def _with_source(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join on ``source``, where null is a source like any other."""
    renamed = right.withColumnRenamed("source", "_source")
    return left.join(renamed, left["source"].eqNullSafe(renamed["_source"]), "left").drop("_source")


def cell_copies(cells: DataFrame, solved: DataFrame, mix: Mix) -> DataFrame:
    """``source, size, n, copies`` (of all ``n`` documents together), with ``target`` and ``source_size``.

    From the longest size down, the copies so far are the rounded running sum of the rates, which leaves a source
    at most half its longest document from its target.  Twice, the one size that fits the gap best then closes it.
    """
    source = Window.partitionBy("source")
    longest = source.orderBy(F.col("size").desc())
    most = F.col("n") * mix.most_copies
    # Rounding the rates keeps reruns equal, though sums of doubles may differ in their last digits.
    cells = _with_source(cells, solved).withColumn("so_far", F.round(F.sum(F.round(_rate(mix), 7) * F.col("n")).over(longest)).cast("long"))
    cells = cells.withColumn("copies", F.least(most, F.col("so_far") - F.lag("so_far", 1, 0).over(longest)))
    for _ in range(2):
        cells = cells.withColumn("gap", F.col("target") - F.sum(F.col("copies") * F.col("size")).over(source))
        room = F.when(F.col("gap") > 0, most - F.col("copies")).otherwise(F.col("copies"))
        cells = cells.withColumn("change", F.when(F.col("size") > 0, F.least(room, F.round(F.abs("gap") / F.col("size")).cast("long"))).otherwise(0))
        rest = F.struct(F.abs(F.abs("gap") - F.col("change") * F.col("size")).alias("rest"), F.col("size").alias("size"))
        cells = cells.withColumn("best", F.min(rest).over(source))
        change = F.when(F.col("best.size") == F.col("size"), F.signum("gap").cast("long") * F.col("change")).otherwise(0)
        cells = cells.withColumn("copies", F.col("copies") + change)
    return cells.select("source", "size", "n", "copies", "target", "source_size")


def mix_sources(docs: DataFrame, mix: Mix = Mix(), id_col: str = "doc_id", source_col: str = "source", size: Column | None = None) -> DataFrame:
    """``row`` (all columns of ``docs``), ``size``, ``source_size``, ``target`` and ``copies`` for each row.

    ``size`` defaults to the words of column ``text``.  Within one source and size, documents are numbered by a hash of
    their id and take turns, so reruns agree.  Repeated rows count as documents of their own; empty documents are taken once.
    """
    size = word_count(docs["text"]) if size is None else size
    rows = docs.select(F.struct("*").alias("row"), docs[source_col].alias("source"), size.alias("size"), F.xxhash64(docs[id_col]).alias("turn"))
    cells = saved(rows.groupBy("source", "size").agg(F.count("*").alias("n")), "sizes")
    targets = source_targets(cells.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size")), mix)
    copies = saved(cell_copies(cells, solve_tilts(cells, targets, mix), mix).withColumn("parts", F.ceil(F.col("n") / mix.rank_rows)), "copies")

    # A size with very many documents is numbered in parts; each part begins where the ones before it end.
    named = copies.withColumnRenamed("source", "_source").withColumnRenamed("size", "_size")
    split = lambda df: df.join(named, df["source"].eqNullSafe(named["_source"]) & (df["size"] == named["_size"])).withColumn("part", F.pmod("turn", "parts"))
    large = split(rows.drop("row")).where("parts > 1").groupBy("_source", "_size", "part").agg(F.count("*").alias("held"))
    before = Window.partitionBy("_source", "_size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    large = large.select(F.col("_source").alias("s"), F.col("_size").alias("z"), F.col("part").alias("p"), F.coalesce(F.sum("held").over(before), F.lit(0)).alias("before"))
    placed = split(rows)
    placed = placed.join(large, placed["source"].eqNullSafe(large["s"]) & (placed["size"] == large["z"]) & (placed["part"] == large["p"]), "left")
    place = F.row_number().over(Window.partitionBy("source", "size", "part").orderBy("turn", F.col("row").getField(id_col))) + F.coalesce("before", F.lit(0))
    up_to = lambda k: F.floor(k * F.col("copies") / F.col("n"))
    return placed.withColumn("place", place).select("row", "size", "source_size", "target", (up_to(F.col("place")) - up_to(F.col("place") - 1)).alias("copies"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document."""
    docs = read_table(spark, folder, "documents")
    sized = saved(docs.select("doc_id", "source", word_count(docs["text"]).alias("size")), "document_sizes")
    mixed = mix_sources(sized, size=sized["size"])
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def repeat_rows(docs: DataFrame, mix: Mix = Mix(), id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """The mix itself: each row of ``docs`` as often as :func:`mix_sources` takes it.

    Rows are stored with a number each.  Only numbers, ids, sources and sizes take part in the mixing, and all else joins the result once.
    """
    stored = saved(docs.select(F.struct("*").alias("whole"), F.monotonically_increasing_id().alias("number")), "numbered")
    narrow = saved(stored.select("number", F.col("whole")[id_col].alias("id"), F.col("whole")[source_col].alias("source"), word_count(F.col("whole")["text"]).alias("size")), "numbered_sizes")
    taken = mix_sources(narrow, mix, "id", "source", narrow["size"]).where("copies > 0")
    copies = taken.select("row.number", F.sequence(F.lit(1), F.col("copies").cast("int")).alias("copies"))
    return stored.join(copies, "number").select("whole", F.explode("copies").alias("copy")).select("whole.*")
