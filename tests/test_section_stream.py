"""The stream of skater deliveries: compacted and restarted, it holds what one load holds."""

import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from stackline.plans.sections import section_table_columns
from stackline.sources.committed import CommittedTables
from stackline.sources.tables import read_table
from stackline.streaming import current_sections, run_section_upsert
from tests import brute


def test_compacted_and_stopped_stream_keeps_every_newest_delivery(spark, odd, tmp_path, monkeypatch):
    columns = section_table_columns(spark, odd)["all_skaters"]
    landing, table = str(tmp_path / "landing"), str(tmp_path / "table")
    lines = read_table(spark, odd, "section_lines").where("file_path like '%-all_skaters.mpac'")

    def run():
        run_section_upsert(spark, landing, columns, str(tmp_path / "checkpoint"), table, batch_bytes=1, most_batches=3)

    commit = CommittedTables.commit

    def stopped(when):
        """Commits end the run: ``base`` ones before anything is written, others when all is written."""

        def end(self, tables, base=False, **options):
            if when == "compacting" and base:
                raise InterruptedError("made up: stopped before compaction")
            version = commit(self, tables, base, **options)
            if when == "committed" and not base:
                raise InterruptedError("made up: stopped after a commit")
            return version

        return end

    # Four landed files make four batches; a part of each delivery lies in each.
    lines.withColumn("n", F.col("line_no") % 4).repartition(4, "n").drop("n").write.option("maxRecordsPerFile", 900).parquet(landing)
    run()
    for when in ("committed", "compacting"):
        lines.limit(5).coalesce(1).write.mode("append").parquet(landing)
        with monkeypatch.context() as patch:
            patch.setattr(CommittedTables, "commit", stopped(when))
            if when == "committed":
                with pytest.raises(StreamingQueryException):
                    run()
            else:
                try:
                    run()
                except StreamingQueryException:
                    pass
        run()
    stored = CommittedTables(spark, table)
    assert stored.depth() <= 3
    ids = [r["batch_id"] for r in stored.read("batches").collect()]
    assert len(ids) == len(set(ids))

    want = set()
    kinds = {"int": "i", "float": "f", "string": "s"}
    for r in brute.newest(brute.table(odd, "section_lines")).itertuples():
        reason, fields = brute.scan(r.value, *brute.dialect(r.file_path))
        if r.file_path.endswith("-all_skaters.mpac") and not reason:
            typed = [brute.typed(fields.get(i), kinds[kind]) for i, _, kind in columns]
            if not any(bad for _, bad in typed):
                want.add((r.file_path, r.line_no, *(v for v, _ in typed)))
    got = current_sections(spark, table).select("file_path", "line_no", *[name for _, name, _ in columns]).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want

    # A later delivery, made up, without a sound line takes its file's rows away.
    path = next(iter(want))[0]
    made = [(path, datetime.datetime(2100, 1, 1), 1, "broken")]
    spark.createDataFrame(made, lines.schema).coalesce(1).write.mode("append").parquet(landing)
    run()
    assert {r["file_path"] for r in current_sections(spark, table).collect()} == {row[0] for row in want} - {path}
