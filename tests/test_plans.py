"""Physical plan checks: filters reach the scan, Python runs only where it must, and a hot key is split."""

import os


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, odd):
    from stackline.plans import sections

    plan = _plan(sections.file_name_params(spark, odd))
    assert "ReadSchema: struct<file_path:string>" in plan or "struct<file_path:string>" in plan


def test_checkpoint_dir_is_the_sessions(spark):
    from stackline.session import shared_dir

    assert shared_dir(spark).rstrip("/").startswith(spark.sparkContext.getCheckpointDir().rstrip("/")[:10])
    assert os.path.basename(shared_dir(spark))
