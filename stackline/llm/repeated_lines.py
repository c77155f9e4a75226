"""Removing lines that several documents share, such as menus, notices and footers.

Lines are compared by a key: without white space at both ends, and with A-Z in lower case.  All lines are exploded with
their place, their keys are hashed, and the documents of each hash are counted.  A line that too many documents have goes
from all of them but the one with the smallest id.  The places to leave out then return to their documents, which are put
together from the runs of lines between them.  Texts move only in that last join, and everything is a DataFrame operation.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stackline.llm.hot_join import join_facts
from stackline.llm.saved import saved
from stackline.sources.tables import read_table

HASH = ["hash", "second_hash"]


def line_key(line: Column) -> Column:
    """What counts when lines are compared: ASCII white space at both ends and the case of A-Z do not."""
    return F.translate(F.btrim(line, F.lit(" \t\n\x0b\x0c\r")), string.ascii_uppercase, string.ascii_lowercase)


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def repeated_places(texts: DataFrame, least_length: int, least_documents: int) -> DataFrame:
    """``id, version, dropped`` for each of ``texts`` (``id, version, text``) that loses lines: their places from 0, in order."""
    placed = texts.where("id is not null").select("id", "version", F.posexplode(_lines(F.col("text"))).alias("place", "line"))
    keyed = placed.select("id", "version", "place", line_key(F.col("line")).alias("key")).where(F.char_length("key") >= least_length)
    # Two hashes of different seed: 128 bits tell all lines apart.
    lines = saved(keyed.select("id", "version", "place", F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("second_hash")), "lines")
    holders = lines.groupBy(*HASH).agg(F.count_distinct("id").alias("documents"), F.min("id").alias("keeper"), F.count("*").alias("n_lines"))
    shared = saved(holders.where(F.col("documents") >= least_documents).drop("documents"), "shared_lines")
    extra = join_facts(lines, shared, HASH, "n_lines").where("id <> keeper")
    return extra.groupBy("id", "version").agg(F.sort_array(F.collect_set("place")).alias("dropped"))


def _without(lines: Column, dropped: Column) -> Column:
    """``lines`` less those at the places ``dropped``, as the runs between them."""

    def run(i: Column) -> Column:
        first = F.when(i == 0, 0).otherwise(F.get(dropped, i - 1) + 1)
        return F.slice(lines, first + 1, F.coalesce(F.get(dropped, i), F.size(lines)) - first)

    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(dropped)), run))


def without_shared_lines(docs: DataFrame, least_length: int = 10, least_documents: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``row`` (all columns of ``docs``), ``text`` without shared lines, ``n_lines`` before and ``n_dropped`` for each row.

    A line goes if its key has at least ``least_length`` characters and stands in at least ``least_documents`` documents,
    unless this document has the smallest id of those.  Lines end at ``\\n``; a null or empty text is one empty line, and a
    null text stays null.  A line that repeats within one document only stays.  Rows that share an id are one document: they
    lose the same lines.  A row without an id keeps its lines, and they do not count.
    """
    whole = docs.select(F.struct("*").alias("row"), docs[id_col].alias("id"), F.xxhash64(docs[text_col]).alias("version"), docs[text_col].alias("text"))
    dropped = repeated_places(whole.select("id", "version", "text"), least_length, least_documents)
    text = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(_without(_lines(F.col("text")), F.col("dropped")), "\n"))
    n_dropped = F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long")
    found = whole.join(dropped, ["id", "version"], "left")
    return found.select("row", text.alias("text"), F.size(_lines(F.col("text"))).cast("long").alias("n_lines"), n_dropped.alias("n_dropped"))


def drop_shared_lines(docs: DataFrame, least_length: int = 10, least_documents: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the texts of :func:`without_shared_lines`."""
    found = without_shared_lines(docs, least_length, least_documents, id_col, text_col)
    return found.select(F.col("row").withField(f"`{text_col}`", F.col("text")).alias("row")).select("row.*")


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines every document has and loses, and a digest of the text that stays."""
    found = without_shared_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
