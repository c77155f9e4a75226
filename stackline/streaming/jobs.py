"""Streaming jobs: word counts, call ingest and the skater section upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackline.plans.calls import typed_calls
from stackline.plans.sections import judged_section
from stackline.functions.delimited import split_fields
from stackline.functions.paths import call_file_parts, section_file_parts
from stackline.functions.text import words
from stackline.operators.records import with_frame
from stackline.sources.committed import CommittedTables
from stackline.sources.specs import TableSpec

LINE_SCHEMA = "file_path string, file_mtime timestamp_ntz, line_no int, value string"


#: About how many bytes of landed files one micro-batch takes.
BATCH_BYTES = 1 << 30


def _stream(spark: SparkSession, landing: str, batch_bytes: int) -> DataFrame:
    return spark.readStream.schema(LINE_SCHEMA).option("maxBytesPerTrigger", batch_bytes).parquet(landing)


def _batch_writer(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Overwriting this batch's own partition makes a replayed batch idempotent.
        batch.withColumn("batch_id", F.lit(batch_id)).hint("rebalance").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch_id").parquet(out)

    return write


def _declare(out: str, rows: DataFrame) -> None:
    """Store the columns of ``rows`` (of a stream) without a row, so that the table can be read before anything has landed."""
    empty = rows.sparkSession.createDataFrame([], rows.schema)
    empty.write.mode("overwrite").parquet(f"{out}/batch_id=-1")


def run_word_count(spark: SparkSession, landing: str, checkpoint: str, out: str, batch_bytes: int = BATCH_BYTES) -> None:
    """Keep running word counts over landing verse lines.

    The counts live in the stream's state store under ``checkpoint``, so a
    restart resumes them without dropping or double-counting lines.  In
    update mode each batch writes only the words whose count changed, under
    its own ``batch_id`` partition; :func:`latest_word_counts` reads each
    word's newest row.
    """
    counts = (
        _stream(spark, landing, batch_bytes)
        .select(F.explode(words(F.col("value"))).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    _declare(out, counts)
    q = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_batch_writer(out))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def latest_word_counts(spark: SparkSession, out: str) -> DataFrame:
    """Each word's count from the newest batch that changed it."""
    rows = spark.read.parquet(out)
    newest = rows.groupBy("word").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(newest, ["word", "batch_id"], "left_semi").select("word", "n")


def run_call_ingest(
    spark: SparkSession, landing: str, spec: TableSpec, checkpoint: str, table: str, quarantine: str,
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Type call lines as they land; accepted rows go to ``table`` and refused ones to ``quarantine``."""
    parts = call_file_parts(F.col("file_path"))
    lines = (
        _stream(spark, landing, batch_bytes)
        .where(F.col("line_no") > 1)
        .select("file_path", "line_no", parts["county"].alias("county"), parts["state"].alias("state"),
                split_fields(F.col("value")).alias("values"))
    )
    write_table, write_rejects = _batch_writer(table), _batch_writer(quarantine)
    typed = typed_calls(lines, spec)
    _declare(table, typed.drop("reject"))
    _declare(quarantine, typed.select("file_path", "line_no", "reject"))

    def write(batch: DataFrame, batch_id: int) -> None:
        judged = typed_calls(batch, spec).persist()
        write_table(judged.where(F.col("reject").isNull()).drop("reject"), batch_id)
        write_rejects(judged.where(F.col("reject").isNotNull()).select("file_path", "line_no", "reject"), batch_id)
        judged.unpersist()

    q = (
        lines.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def run_section_upsert(
    spark: SparkSession, landing: str, columns: list[tuple[str, str, str]], checkpoint: str, table: str,
    section: str = "all_skaters", batch_bytes: int = BATCH_BYTES, most_batches: int = 50,
) -> None:
    """Type skater lines as deliveries land, adding each batch once (merge on read).

    Every delivery's typed rows are kept with its ``file_mtime``; :func:`current_sections` reads, per file, only the
    newest delivery, so a later or corrected delivery replaces the earlier one and a repeated delivery changes nothing.
    After ``most_batches`` batches the table is compacted to the newest deliveries, so that reading never goes through
    more of them.  A table belongs to one ``checkpoint``: batches that it holds are not added again.
    """
    parts = section_file_parts(F.col("file_path"))
    lines = (
        _stream(spark, landing, batch_bytes)
        .where(F.col("file_path").endswith(f"-{section}.mpac") | F.col("file_path").endswith(f"-{section}.lgc"))
        .select("*", *[parts[k].alias(k) for k in ("league", "team", "season", "section")])
        .where(F.col("section") == section)
    )
    judged = lambda batch: judged_section(with_frame(batch).withColumn("fields", F.col("frame.fields")), columns)
    stored = CommittedTables(spark, table)
    batches = lambda *ids: spark.createDataFrame([(i,) for i in ids], "batch_id long")
    if not stored.depth():
        stored.commit({"rows": spark.createDataFrame([], judged(lines).schema), "batches": batches(-1)})

    def write(batch: DataFrame, batch_id: int) -> None:
        last = stored.read("batches").agg(F.max("batch_id")).first()[0]
        if batch_id > last:
            stored.commit({"rows": judged(batch), "batches": batches(batch_id)})
        if stored.depth() > most_batches:
            stored.commit({"rows": _newest_deliveries(stored), "batches": batches(max(batch_id, last))}, base=True)

    q = (
        lines.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def _newest_deliveries(stored: CommittedTables) -> DataFrame:
    """Each line of each file's newest delivery once, refused ones too."""
    rows = stored.read("rows").drop("version")
    newest = rows.groupBy("file_path").agg(F.max("file_mtime").alias("file_mtime"))
    return rows.join(newest, ["file_path", "file_mtime"], "left_semi").dropDuplicates(["file_path", "file_mtime", "line_no"])


def current_sections(spark: SparkSession, table: str) -> DataFrame:
    """Rows of each file's newest delivery; lines refused in that delivery are left out."""
    return _newest_deliveries(CommittedTables(spark, table)).where(F.col("reject").isNull()).drop("reject")
