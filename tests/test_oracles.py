"""Queries that SQL can state exactly, compared with their DuckDB statements."""

import os

import duckdb
import pytest

from stackline.plans import sections, specs, verse

CASES = [
    (specs.take_first, specs.FIRST_SPEC_SQL),
    (sections.file_name_params, sections.FILE_NAME_PARAMS_SQL),
    (verse.word_count_job, verse.WORD_COUNT_SQL),
    (verse.pig_latin_corpus, verse.PIG_LATIN_SQL),
]


def _duck(folder):
    con = duckdb.connect()
    for name in ("layout_specs", "section_lines", "verse_lines"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name + '.parquet')}')")
    return con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_matches_duckdb(spark, data_root, job, sql, which):
    folder = os.path.join(data_root, which)
    got = sorted(tuple(r) for r in job(spark, folder).collect())
    want = sorted(tuple(r) for r in _duck(folder).execute(sql).fetchall())
    assert got == want
