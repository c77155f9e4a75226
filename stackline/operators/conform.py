"""Applying a table spec to decoded records: project, type and check.

Two modes:

* strict - every listed field id must be present (else ``missing_id``), strings
  stay as they are (an empty value is ``''``) and a number must parse, an
  empty one included (else ``bad_number``);
* lenient - a missing or empty value is NULL, and only a present value that
  fails its type rejects the record (``bad_number``).

With ``optional``, strict mode makes an exception for the columns that the spec
marks nullable: a missing id or an empty number is NULL there.

:func:`conform` adds the typed columns plus ``reject`` (the reason, NULL for
an accepted record) and ``reject_detail`` (the offending id or column), so a
job can write accepted and quarantined rows from one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stackline.functions.values import NUMERIC_TYPES, blank_to_null, parse_as, spark_type
from stackline.sources.specs import SpecColumn

MISSING_ID = "missing_id"
BAD_NUMBER = "bad_number"
NULL_VALUE = "null_value"


def source_text(col: SpecColumn, params: dict[str, Column] | None = None, values: str | None = None) -> Column:
    """The raw text of a spec column: a run parameter, a field of ``fields`` or a position of ``values``."""
    params = params or {}
    if col.source_kind == "param":
        if col.source not in params:
            raise KeyError(f"parameter {col.source!r} was not given")
        return params[col.source].cast("string")
    if col.source_kind == "field_id":
        return F.col("fields")[col.source]
    if col.source_kind == "pos":
        return F.get(F.col(values or "values"), int(col.source))
    raise ValueError(f"column {col.name!r} has no value source")


def conform(
    df: DataFrame,
    columns: list[SpecColumn],
    *,
    strict: bool,
    optional: bool = False,
    params: dict[str, Column] | None = None,
    values: str | None = None,
    names: dict[str, str] | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """Typed columns for ``columns`` plus ``reject`` and ``reject_detail``.

    ``names`` renames output columns; ``keep`` lists input columns to carry.
    The work is split into three projections (raw text, typed values, the
    first failure) so that each compiles to small generated code however
    wide the spec is.
    """
    names = names or {}
    keep = keep if keep is not None else []
    text = [f"_t{i}" for i in range(len(columns))]

    def ref(name: str) -> Column:
        return F.col(f"`{name}`")

    typed = [names.get(c.name, c.name) for c in columns]
    staged = df.select(*keep, *[source_text(c, params, values).alias(t) for c, t in zip(columns, text)])
    parsed = []
    for c, t, out in zip(columns, text, typed):
        raw = F.col(t) if strict else blank_to_null(F.col(t))
        parsed.append(parse_as(raw, c.data_type).cast(spark_type(c.data_type)).alias(out))
    staged = staged.select(*[ref(k) for k in keep], *text, *parsed)
    failures = []
    if strict:
        for c, t in zip(columns, text):
            if c.source_kind == "field_id" and not (optional and c.nullable):
                failures.append(F.when(F.col(t).isNull(), F.struct(F.lit(MISSING_ID).alias("r"), F.lit(c.source).alias("d"))))
    for c, t, out in zip(columns, text, typed):
        if c.data_type in NUMERIC_TYPES or c.data_type == "timestamp":
            present = F.col(t).isNotNull() if strict and not (optional and c.nullable) else (F.col(t) != "")
            failures.append(F.when(present & ref(out).isNull(), F.struct(F.lit(BAD_NUMBER).alias("r"), F.lit(c.name).alias("d"))))
    if failures:
        first = F.get(F.filter(F.array(*failures), lambda x: x.isNotNull()), 0)
    else:
        first = F.lit(None).cast("struct<r:string,d:string>")
    return staged.select(*[ref(k) for k in keep], *[ref(t) for t in typed], first["r"].alias("reject"), first["d"].alias("reject_detail"))


def not_null_violation(columns: list[SpecColumn], names: dict[str, str] | None = None) -> Column:
    """Name of the first non-nullable column that is NULL, or NULL."""
    names = names or {}
    out = F.lit(None).cast("string")
    for c in reversed([c for c in columns if not c.nullable]):
        n = names.get(c.name, c.name)
        out = F.when(F.col(n).isNull(), F.lit(n)).otherwise(out)
    return out


def enforce_not_null(df: DataFrame, columns: list[SpecColumn], names: dict[str, str] | None = None) -> DataFrame:
    """Fail the job on the first NULL in a column the spec marks non-nullable.

    Each such column is wrapped in ``coalesce(c, raise_error(...))``, so the
    check runs wherever the value is used and cannot be pruned away.
    """
    names = names or {}
    guarded = {}
    for c in columns:
        if not c.nullable:
            n = names.get(c.name, c.name)
            guarded[n] = F.coalesce(F.col(n), F.raise_error(F.lit(f"NULL in non-nullable column {n}")))
    return df.withColumns(guarded) if guarded else df
