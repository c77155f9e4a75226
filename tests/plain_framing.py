"""Two plain statements of the stacked record format, to compare the batch decoder with."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stackline.functions.framing import BAD_LENGTH, NO_END, OK, OVERRUN, WRONG_START, Dialect, DialectColumns, as_columns

_OPEN = "open"


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def _sub(text: Column, pos, length) -> Column:
    """One-based substring with column or literal bounds."""
    return text.substr(_c(pos), _c(length))


def _state(pos: Column, status: Column, entries: Column) -> Column:
    return F.struct(pos.alias("pos"), status.alias("status"), entries.alias("entries"))


def decode_expr(value: Column, dialect: Dialect | DialectColumns) -> Column:
    """Decode one stacked record per row into ``struct<status, fields>``.

    ``fields`` is NULL unless ``status`` is ``ok``.
    """
    d = as_columns(dialect)
    head = d.id_width + d.length_width
    n = F.length(value)
    entry_type = "array<struct<k:string,v:string>>"
    empty = F.array().cast(entry_type)

    first_ok = value.isNotNull() & (n > 0) & (_sub(value, 1, 1) == d.start)
    seed = _state(
        F.lit(2),
        F.when(first_ok, F.lit(_OPEN)).otherwise(F.lit(WRONG_START)),
        empty,
    )

    def step(acc: Column, _i: Column) -> Column:
        pos = acc["pos"]
        status = acc["status"]
        entries = acc["entries"]
        len_text = _sub(value, pos + d.id_width, d.length_width)
        length = F.when(len_text.rlike("^[0-9]+$"), len_text.try_cast("int"))
        value_start = pos + head
        next_pos = value_start + length

        def stop(reason: str) -> Column:
            return _state(pos, F.lit(reason), entries)

        field = F.struct(
            _sub(value, pos, d.id_width).alias("k"),
            _sub(value, value_start, length).alias("v"),
        )
        return (
            F.when(status != _OPEN, acc)
            .when(pos > n, stop(NO_END))
            .when(_sub(value, pos, 1) == d.end, stop(OK))
            .when(n - pos + 1 < head, stop(NO_END))
            .when(length.isNull(), stop(BAD_LENGTH))
            .when(next_pos - 1 > n, stop(OVERRUN))
            .otherwise(_state(next_pos, F.lit(_OPEN), F.concat(entries, F.array(field))))
        )

    # Every field consumes at least ``head`` characters, so this many steps
    # always reach a terminal status.
    steps = F.sequence(F.lit(0), (F.coalesce(n, F.lit(0)) / head).cast("int") + 1)
    final = F.aggregate(steps, seed, step)
    status = F.when(final["status"] == _OPEN, F.lit(NO_END)).otherwise(final["status"])
    entries = final["entries"]
    keys = F.transform(entries, lambda e: e["k"])
    # A repeated id keeps its last value: drop every entry whose id occurs again later.
    last_wins = F.filter(
        entries,
        lambda e, i: ~F.array_contains(F.slice(keys, i + 2, F.greatest(F.size(keys) - i - 1, F.lit(0))), e["k"])
        | (i == F.size(keys) - 1),
    )
    deduped = F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(last_wins)
    fields = F.when(status == OK, F.map_from_entries(deduped))
    return F.struct(status.alias("status"), fields.alias("fields"))


def walk_record(line: str | None, id_width: int, length_width: int, start: str, end: str):
    """Walk one stacked line; return ``(status, fields)``, fields None unless ok."""
    if not line or line[0] != start:
        return WRONG_START, None
    n = len(line)
    head = id_width + length_width
    pos = 1
    fields: dict[str, str] = {}
    while True:
        if pos >= n:
            return NO_END, None
        if line[pos] == end:
            return OK, fields
        if n - pos < head:
            return NO_END, None
        length_text = line[pos + id_width : pos + head]
        if not (length_text.isascii() and length_text.isdigit()):
            return BAD_LENGTH, None
        stop = pos + head + int(length_text)
        if stop > n:
            return OVERRUN, None
        fields[line[pos : pos + id_width]] = line[pos + head : stop]
        pos = stop
