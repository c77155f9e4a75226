"""Table specs: JSON documents that tell a job how to read and type a data set.

A spec comes in one of four shapes:

* nested - ``{name, origin, path, parser, params?, fields}``; each field has
  ``name``, ``dt``, ``nullable`` and ``parsing`` with ``param`` or ``field_id``;
* flat by id - a list of ``{name, dt, nullable, id | param}``;
* flat by position - a list of ``{name, dt, nullable, pos | param}``;
* section map - a list of ``{section, map}``, where the n-th name of a map is
  field id n, zero-padded to three digits, typed string.

:func:`spec_columns` normalises every spec of a spec table into one row per
column, in Spark.  A column is nullable only when ``nullable`` is exactly the
text ``True`` (JSON ``true`` means not nullable).  A named parameter wins over
an id or a position.  A nested spec may name its key columns in ``keyfields``.

A job takes one spec as configuration: :func:`load_spec` finds it in a spec
table, :func:`read_spec` takes it as a file, JSON text or parsed JSON.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stackline.functions.framing import Dialect
from stackline.functions.values import KNOWN_TYPES
from stackline.sources.tables import read_table

STACKED_TYPE = "StackedFieldSpecification"

_NESTED = (
    "struct<keyfields:array<string>,parser:struct<type:string,field_count:string,field_id_size:string,field_length_size:string,"
    "record_start_char:string,record_end_char:string>,"
    "fields:array<struct<name:string,dt:string,nullable:string,parsing:struct<param:string,field_id:string>>>>"
)
_LISTED = (
    "array<struct<name:string,dt:string,nullable:string,param:string,id:string,pos:string,"
    "section:string,map:array<string>>>"
)


def _shape(content: Column) -> Column:
    return F.substring(F.ltrim(content), 1, 1)


def _column_row(section, position, name, dt, nullable, param, field_id, pos) -> Column:
    kind = (
        F.when(param.isNotNull(), F.lit("param"))
        .when(field_id.isNotNull(), F.lit("field_id"))
        .when(pos.isNotNull(), F.lit("pos"))
        .otherwise(F.lit("none"))
    )
    return F.struct(
        section.alias("section"),
        position.alias("position"),
        name.alias("name"),
        F.when(dt.isin(*KNOWN_TYPES), dt).otherwise(F.lit("string")).alias("data_type"),
        F.coalesce(nullable == "True", F.lit(False)).alias("nullable"),
        kind.alias("source_kind"),
        F.coalesce(param, field_id, pos).alias("source"),
    )


def spec_columns(specs: DataFrame) -> DataFrame:
    """One row per column of each spec: ``spec_path, section, position, name, data_type,
    nullable, source_kind, source`` (``section`` is '' outside section maps)."""
    nested = F.from_json(F.when(_shape(F.col("content")) == "{", F.col("content")), _NESTED)
    listed = F.from_json(F.when(_shape(F.col("content")) == "[", F.col("content")), _LISTED)
    parsed = specs.select("spec_path", nested.alias("nested"), listed.alias("listed"))

    from_nested = parsed.select(
        "spec_path", F.posexplode(F.col("nested.fields")).alias("i", "f")
    ).select(
        "spec_path",
        _column_row(
            F.lit(""), F.col("i") + 1, F.col("f.name"), F.col("f.dt"), F.col("f.nullable"),
            F.col("f.parsing.param"), F.col("f.parsing.field_id"), F.lit(None).cast("string"),
        ).alias("c"),
    )
    entries = parsed.select("spec_path", F.posexplode(F.col("listed")).alias("i", "e"))
    from_flat = entries.where(F.col("e.map").isNull()).select(
        "spec_path",
        _column_row(
            F.lit(""), F.col("i") + 1, F.col("e.name"), F.col("e.dt"), F.col("e.nullable"),
            F.col("e.param"), F.col("e.id"), F.col("e.pos"),
        ).alias("c"),
    )
    from_maps = (
        entries.where(F.col("e.map").isNotNull())
        .select("spec_path", F.col("e.section").alias("section"), F.posexplode(F.col("e.map")).alias("i", "name"))
        .select(
            "spec_path",
            _column_row(
                F.col("section"), F.col("i") + 1, F.col("name"), F.lit("string"), F.lit("True"),
                F.lit(None).cast("string"), F.lpad((F.col("i") + 1).cast("string"), 3, "0"),
                F.lit(None).cast("string"),
            ).alias("c"),
        )
    )
    return from_nested.unionByName(from_flat).unionByName(from_maps).select("spec_path", "c.*")


def spec_parsers(specs: DataFrame) -> DataFrame:
    """Per spec: its record ``format`` (stacked or raw) and, for stacked specs, the dialect."""
    nested = F.from_json(F.when(_shape(F.col("content")) == "{", F.col("content")), _NESTED)
    p = nested["parser"]
    stacked = F.coalesce(F.lower(p["type"]) == STACKED_TYPE.lower(), F.lit(False))
    return specs.select(
        "spec_path",
        F.when(stacked, F.lit("stacked")).otherwise(F.lit("raw")).alias("format"),
        p["field_id_size"].cast("int").alias("id_width"),
        p["field_length_size"].cast("int").alias("length_width"),
        p["record_start_char"].alias("start"),
        p["record_end_char"].alias("end"),
        nested["keyfields"].alias("key_fields"),
    )


@dataclass(frozen=True)
class SpecColumn:
    section: str
    position: int
    name: str
    data_type: str
    nullable: bool
    source_kind: str
    source: str | None


@dataclass(frozen=True)
class TableSpec:
    spec_path: str
    format: str
    dialect: Dialect | None
    columns: list[SpecColumn] = field(default_factory=list)
    key_fields: list[str] = field(default_factory=list)

    def section(self, name: str) -> list[SpecColumn]:
        return [c for c in self.columns if c.section == name]

    def params(self) -> list[str]:
        return [c.source for c in self.columns if c.source_kind == "param"]

    def keys(self) -> list[str]:
        """The names of the key columns: ``keyfields``, or the first column without them."""
        return self.key_fields or [c.name for c in self.columns[:1]]


def spec_text(spark: SparkSession, folder: str, spec_path: str) -> str:
    """The JSON text of one spec of the ``layout_specs`` table of ``folder``."""
    found = read_table(spark, folder, "layout_specs").where(F.col("spec_path") == spec_path).select("content").first()
    if found is None:
        raise KeyError(f"no spec {spec_path!r} in layout_specs")
    return found["content"]


def load_spec(spark: SparkSession, folder: str, spec_path: str) -> TableSpec:
    """One spec of the ``layout_specs`` table of ``folder``, as it stands now."""
    return _parsed(spec_path, spec_text(spark, folder, spec_path))


def read_spec(spark: SparkSession, spec: TableSpec | str | dict | list) -> TableSpec:
    """A spec given as parsed JSON, as JSON text (starting with ``{`` or ``[``), or as the path of a JSON file.

    A spec that was read before is returned as it is.
    """
    if isinstance(spec, TableSpec):
        return spec
    if not isinstance(spec, str):
        return _parsed("", json.dumps(spec))
    if spec.lstrip()[:1] in ("{", "["):
        return _parsed("", spec)
    return _parsed(spec, spark.read.text(spec, wholetext=True).first()["value"])


def _text(value: object) -> str | None:
    """A JSON value as Spark reads it into a string column."""
    return value if value is None or isinstance(value, str) else json.dumps(value)


def _parsed(spec_path: str, content: str) -> TableSpec:
    """One spec, by the rules of :func:`spec_columns` and :func:`spec_parsers`, which read whole tables of specs."""
    found = json.loads(content)
    nested = found if isinstance(found, dict) else {}
    parser = nested.get("parser") or {}
    stacked = (parser.get("type") or "").lower() == STACKED_TYPE.lower()
    columns = []

    def add(section: str, position: int, name: str, dt: str, nullable: object, **sources: object) -> None:
        kind, source = next(((k, _text(v)) for k, v in sources.items() if v is not None), ("none", None))
        columns.append(SpecColumn(section, position, name, dt if dt in KNOWN_TYPES else "string", nullable == "True", kind, source))

    for i, f in enumerate(nested.get("fields") or [], 1):
        parsing = f.get("parsing") or {}
        add("", i, f.get("name"), f.get("dt"), f.get("nullable"), param=parsing.get("param"), field_id=parsing.get("field_id"))
    for i, f in enumerate(found if isinstance(found, list) else [], 1):
        if f.get("map") is None:
            add("", i, f.get("name"), f.get("dt"), f.get("nullable"), param=f.get("param"), field_id=f.get("id"), pos=f.get("pos"))
        for k, name in enumerate(f.get("map") or [], 1):
            add(f.get("section"), k, name, "string", "True", field_id=f"{k:03}")
    columns.sort(key=lambda c: (c.section, c.position))
    return TableSpec(spec_path, "stacked" if stacked else "raw", Dialect.from_parser(parser) if stacked else None, columns, nested.get("keyfields") or [])
