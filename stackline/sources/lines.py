"""Raw files delivered as tables of lines, and folders of text files.

A line table has ``file_path, file_mtime, line_no, value``: one row per line
of one delivery of a file.  A file may be delivered several times (an exact
copy with the same ``file_mtime``, or a corrected version with a later one),
and rows may repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DELIVERY = ["file_path", "file_mtime", "line_no"]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Exact repeated rows once.

    Rows equal in file, delivery time and line number are whole copies, so a
    plain ``distinct`` removes them; it runs as a hash aggregate with a
    map-side combine (``dropDuplicates`` on the key would need a sort-based
    ``first`` over the text).
    """
    return lines.distinct()


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """Only each file's newest delivery, exact repeats once.

    The newest ``file_mtime`` per file is a partial (map-side) aggregate, one
    row per file; joining it back is a left-semi join that AQE broadcasts when
    its measured size is small and otherwise runs as a sort-merge join with
    skewed partitions split.  The de-duplication then reuses the join's
    partitioning on ``file_path``.
    """
    newest = lines.groupBy("file_path").agg(F.max("file_mtime").alias("file_mtime"))
    return distinct_lines(lines.join(newest, ["file_path", "file_mtime"], "left_semi"))


def text_line_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every text file under ``folder``: ``file_path`` relative to it, ``value``.

    Lines are split on LF only and keep every other character, so blank lines,
    indentation and trailing tabs survive.
    """
    root = _root_uri(spark, folder)
    df = (
        spark.read.option("recursiveFileLookup", "true")
        .text(folder, lineSep="\n")
        .select(F.col("_metadata.file_path").alias("_uri"), "value")
    )
    return df.select(_relative(F.col("_uri"), root).alias("file_path"), "value")


def whole_file_scan(spark: SparkSession, folder: str) -> DataFrame:
    """One row per text file under ``folder``: ``file_path`` relative to it and its exact ``content``."""
    root = _root_uri(spark, folder)
    df = (
        spark.read.option("recursiveFileLookup", "true")
        .text(folder, wholetext=True)
        .select(F.col("_metadata.file_path").alias("_uri"), F.col("value").alias("content"))
    )
    return df.select(_relative(F.col("_uri"), root).alias("file_path"), "content")


def _root_uri(spark: SparkSession, folder: str) -> str:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(hpath).toUri().getRawPath()).rstrip("/") + "/"


def _relative(uri, root: str):
    """Path below the folder ``root`` (a raw URI path), percent-decoded (a literal ``+`` stays a plus)."""
    rel = uri.substr(F.locate(root, uri) + len(root), F.lit(1 << 30))
    return F.url_decode(F.replace(rel, F.lit("+"), F.lit("%2B")))
