"""Incremental forms of the ingests, as Structured Streaming queries over a landing folder.

Each job reads Parquet files of raw lines (``file_path, file_mtime, line_no,
value``) as they land, keeps its progress in a checkpoint folder, and writes
every micro-batch under its own ``batch_id`` partition with overwrite, so a
batch replayed after a failure replaces its own output instead of adding to
it: each line is applied exactly once across restarts.
"""

from stackline.streaming.jobs import (
    LINE_SCHEMA,
    run_call_ingest,
    run_section_upsert,
    run_word_count,
    current_sections,
)

__all__ = ["LINE_SCHEMA", "run_call_ingest", "run_section_upsert", "run_word_count", "current_sections"]
