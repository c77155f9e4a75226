"""Session helpers: where jobs may write, and a session for command-line use."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their tables, quarantine and stream checkpoints below it, so
    that any executor (and a restarted driver) can reach them.  In local mode,
    where every task runs on this machine, an unset folder becomes a fresh
    temporary one; on a cluster the job stops instead.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found is None:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
            found = sc.getCheckpointDir()
    if found is None:
        if re.fullmatch(r"local(\[.*\])?", sc.master) is None:
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="stackline-"))
        found = sc.getCheckpointDir()
    return str(found).rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below :func:`shared_dir` for one run of job ``name``."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def small_files_together(spark: SparkSession) -> Iterator[None]:
    """Let the jobs run inside read many small files in one task.

    Spark counts each file as 4 MB more than it has, so a task gets a few dozen at most, and a folder of many
    small files takes longer to start its tasks than to read.  Here a file counts 64 KB more.  Large files are
    split as ever, and the session's own setting is back afterwards.
    """
    name = "spark.sql.files.openCostInBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "64k")
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def files_open_together(spark: SparkSession, most: int) -> Iterator[None]:
    """Let the partitioned writes inside keep up to ``most`` files open in a task.

    Otherwise a task sorts all its rows by partition first, to write one file after the other, and needs the
    memory for it.  The session's own setting is back afterwards.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(most))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def build_session(app_name: str = "stackline", master: str | None = None) -> SparkSession:
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
