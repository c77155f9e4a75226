"""Table specs as data: normalisation, first-n lookup and spec-driven loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stackline.sources.specs import spec_columns
from stackline.sources.tables import read_table


def apply_table_spec(spark: SparkSession, folder: str) -> DataFrame:
    """Every spec of ``layout_specs`` as one row per column it gives a dataset."""
    return spec_columns(read_table(spark, folder, "layout_specs"))


# The first spec by path, in DuckDB SQL over the input tables as views.
FIRST_SPEC_SQL = "SELECT spec_path, content FROM layout_specs ORDER BY spec_path LIMIT 1"


def take_first(spark: SparkSession, folder: str, n: int = 1) -> DataFrame:
    """The first ``n`` specs by path (code-point order), content unchanged."""
    return read_table(spark, folder, "layout_specs").orderBy("spec_path").limit(n)
