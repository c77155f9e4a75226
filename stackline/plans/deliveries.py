"""Deliveries of raw stacked files: framing checks, an inventory, and merging repeated deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stackline.functions.framing import OK
from stackline.operators.records import with_frame
from stackline.session import new_work_dir
from stackline.sources.committed import CommittedTables
from stackline.sources.lines import distinct_lines
from stackline.sources.tables import read_table

STACKED_TABLES = ("season_lines", "section_lines")


def all_stacked_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of both stacked line tables, tagged with ``table_name``, exact repeats once."""
    parts = [
        distinct_lines(read_table(spark, folder, t)).withColumn("table_name", F.lit(t)) for t in STACKED_TABLES
    ]
    return parts[0].unionByName(parts[1])


def validate_framing(spark: SparkSession, folder: str) -> DataFrame:
    """Every stacked line, any delivery, whose framing is broken, with the first failure."""
    framed = with_frame(all_stacked_lines(spark, folder))
    return framed.where(F.col("frame.status") != OK).select(
        "table_name", "file_path", "file_mtime", "line_no", F.col("frame.status").alias("reason")
    )


def delivery_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery of each file: distinct lines, malformed lines, and its recency rank."""
    framed = with_frame(all_stacked_lines(spark, folder))
    per_delivery = framed.groupBy("table_name", "file_path", "file_mtime").agg(
        F.count("*").alias("lines"), F.count_if(F.col("frame.status") != OK).alias("malformed")
    )
    newest_first = Window.partitionBy("table_name", "file_path").orderBy(F.col("file_mtime").desc())
    return per_delivery.select(
        "table_name", "file_path", "file_mtime", "lines", "malformed", F.dense_rank().over(newest_first).alias("rank")
    )


def merge_deliveries(current: DataFrame | None, batch: DataFrame, held: DataFrame | None = None) -> DataFrame:
    """Apply a batch of deliveries to a table of current lines, as an upsert keyed by file and line.

    For every file the batch touches, its newest delivery (newer than the
    stored one) replaces the file's lines: lines at its line numbers are
    replaced and line numbers it lacks are deleted.  Exact repeats change
    nothing, and a batch delivery older than the stored one is ignored.
    Files the batch does not touch keep their lines.

    With ``held`` (``table_name, file_path, held``, one row per file), only deliveries newer than the held ones
    are returned.  They are left out of the list of newest deliveries, so the lines go through one join only.
    """
    key = ["table_name", "file_path"]
    candidates = batch if current is None else batch.unionByName(current)
    newest = candidates.groupBy(*key).agg(F.max("file_mtime").alias("file_mtime"))
    if held is not None:
        newest = newest.join(held, key, "left").where(F.col("held").isNull() | (F.col("file_mtime") > F.col("held"))).drop("held")
    return distinct_lines(candidates.join(newest, [*key, "file_mtime"], "left_semi"))


class CurrentLinesStore:
    """A stored table of current lines, keyed by table, file and line number.

    Each :meth:`merge` commits only the deliveries of the batch that are newer
    than what the store holds; a read keeps, per file, the lines of its newest
    delivery, so a newer delivery replaces the lines at its line numbers and
    removes the ones it lacks.  :meth:`compact` writes the current lines anew,
    after which superseded lines are no longer read.  A merge that stops
    halfway changes nothing.
    """

    KEY = ["table_name", "file_path"]

    def __init__(self, spark: SparkSession, root: str):
        self._tables = CommittedTables(spark, root)

    def _stored(self) -> DataFrame | None:
        stored = self._tables.read("lines")
        return None if stored is None else stored.drop("version")

    def current(self) -> DataFrame:
        stored = self._stored()
        if stored is None:
            raise RuntimeError("the store is empty")
        # A commit holds one delivery of a file at most, and each of its lines once.
        return stored if self._tables.depth() == 1 else merge_deliveries(None, stored)

    def merge(self, batch: DataFrame) -> int:
        """Upsert a batch of deliveries; returns the committed version."""
        stored = self._stored()
        held = None if stored is None else stored.groupBy(*self.KEY).agg(F.max("file_mtime").alias("held"))
        return self._tables.commit({"lines": merge_deliveries(None, batch, held)}, shuffled=True)

    def compact(self) -> int:
        """Write the current lines as a new base; superseded lines are left behind."""
        return self._tables.commit({"lines": self.current()}, base=True, shuffled=self._tables.depth() > 1)


def latest_delivery_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The stored table of current lines after every delivery of both tables has been merged in.

    Deliveries arrive in two batches (older and newer by ``file_mtime``), each
    merged as an upsert; the store is then compacted and read back.
    """
    store = CurrentLinesStore(spark, new_work_dir(spark, "current_lines"))
    lines = all_stacked_lines(spark, folder).select("table_name", "file_path", "file_mtime", "line_no", "value")
    cut = lines.agg(F.percentile_approx("file_mtime", 0.5)).first()[0]
    store.merge(lines.where(F.col("file_mtime") <= F.lit(cut)))
    store.merge(lines.where(F.col("file_mtime") > F.lit(cut)))
    store.compact()
    return store.current().select("table_name", "file_path", "line_no", "file_mtime", "value")


def delivery_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every field value that a delivery changed, added or removed against the one before it of the same file.

    Each value is sent to its own delivery as the new one and to the next delivery as the old one, so one grouping
    pairs them.  A malformed line has no fields.
    """
    file, lines = ["table_name", "file_path"], all_stacked_lines(spark, folder)
    by_time = Window.partitionBy(*file).orderBy("file_mtime")
    deliveries = lines.select(*file, "file_mtime").distinct().select(
        *file, "file_mtime", F.lag("file_mtime").over(by_time).alias("before"), F.lead("file_mtime").over(by_time).alias("after")
    )
    repeated = deliveries.where(F.col("before").isNotNull() | F.col("after").isNotNull())
    framed = with_frame(lines.join(repeated, [*file, "file_mtime"])).where(F.col("frame.status") == OK)
    values = framed.select(*file, "file_mtime", "line_no", "before", "after", F.explode("frame.fields").alias("field_id", "value"))
    none = F.lit(None).cast("string")
    sides = F.array(
        F.struct(F.when(F.col("before").isNotNull(), F.col("file_mtime")).alias("file_mtime"), none.alias("old"), F.col("value").alias("new")),
        F.struct(F.col("after").alias("file_mtime"), F.col("value").alias("old"), none.alias("new")),
    )
    sent = values.select(*file, "line_no", "field_id", F.inline(sides)).where(F.col("file_mtime").isNotNull())
    paired = sent.groupBy(*file, "file_mtime", "line_no", "field_id").agg(F.max("old").alias("old_value"), F.max("new").alias("new_value"))
    return paired.where(~F.col("old_value").eqNullSafe(F.col("new_value")))
