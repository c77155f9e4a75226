"""Append-only tables that change together, and that a stopped run cannot damage."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class CommittedTables:
    """Tables below ``root``, to which every commit adds rows.

    A commit first writes rows of every table, each to a folder with a new name, and lists that name last.
    A run that stops before leaves rows that nobody reads, and the next run neither completes nor
    replaces them: it starts from what was committed.  The list also holds the schemas, so a
    table without any row can be read too.  Only one run at a time may commit to a ``root``.
    """

    _LIST = "version int, part string, base boolean, schemas string"

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _commits(self) -> list[Row]:
        """All commits from the last base on, in order."""
        spark = self.spark
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/commits")
        if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
            return []
        found = spark.read.schema(self._LIST).parquet(f"{self.root}/commits").orderBy("version").collect()
        start = max((i for i, c in enumerate(found) if c["base"]), default=0)
        return found[start:]

    def depth(self) -> int:
        """How many commits a read goes through."""
        return len(self._commits())

    def read(self, name: str) -> DataFrame | None:
        """The committed rows of a table with the ``version`` that added them; None before the first commit."""
        commits = self._commits()
        if not commits:
            return None
        schema = StructType.fromJson(json.loads(commits[-1]["schemas"])[name]).add("part", "string")
        # Only the folders of these commits are listed, however many were written before the last base.
        folders = [f"{self.root}/{name}/part={c['part']}" for c in commits]
        rows = self.spark.read.schema(schema).option("basePath", f"{self.root}/{name}").parquet(*folders)
        versions = F.create_map(*(F.lit(x) for c in commits for x in (c["part"], c["version"])))
        return rows.withColumn("version", versions[F.col("part")]).drop("part")

    def commit(self, tables: dict[str, DataFrame], base: bool = False, partition_by: list[str] | None = None, shuffled: bool = False) -> int:
        """Add rows to all ``tables`` at once.  With ``base``, they replace everything that was committed before.

        Each table is partitioned by those columns of ``partition_by`` that it has.  Rows are shuffled once more to size
        the files, unless they are ``shuffled``: they come from a join or grouping, whose tasks AQE has sized already.
        """
        version = max((c["version"] for c in self._commits()), default=0) + 1
        part = f"p{uuid.uuid4().hex}"
        for name, rows in tables.items():
            by = [c for c in partition_by or [] if c in rows.columns]
            sized = rows if shuffled else rows.hint("rebalance", *by)
            sized.write.partitionBy(*by).parquet(f"{self.root}/{name}/part={part}")
        schemas = json.dumps({name: rows.schema.jsonValue() for name, rows in tables.items()})
        listed = self.spark.createDataFrame([(version, part, base, schemas)], self._LIST)
        listed.coalesce(1).write.mode("append").parquet(f"{self.root}/commits")
        return version
