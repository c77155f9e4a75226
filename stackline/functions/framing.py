"""Decoding of stacked (tag-length-value) text records as Spark column expressions.

A stacked record is one line of text::

    START (id length value)* END

``id`` has a fixed width, ``length`` is a fixed-width decimal count of the
characters (not bytes) in the value that follows, and there is no separator or
escape, so each field's offset depends on every earlier length.  Neither
``split`` nor a regular expression can tokenise such a line.

Lines are decoded in Arrow batches, a slice at a time.  The cursors of all lines in a slice move on
together, one field a step, so the work is done by numpy and not line by line.

:func:`decode` returns a struct ``<status string, fields map<string,string>>``.
``status`` is ``ok`` or the first framing failure, in the order they are
checked: ``wrong_start`` (empty line or first character is not the start
marker), ``no_end`` (the line ends where an id or the end marker is expected),
``bad_length`` (a length is not all ASCII digits), ``overrun`` (a value runs
past the end of the line).  Text after the end marker is ignored, ids are
opaque, and a repeated id keeps its last value.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

# Ship this module's Python code with the tasks, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OK = "ok"
WRONG_START = "wrong_start"
NO_END = "no_end"
BAD_LENGTH = "bad_length"
OVERRUN = "overrun"


@dataclass(frozen=True)
class Dialect:
    """Framing parameters of a stacked record format."""

    id_width: int
    length_width: int
    start: str
    end: str

    @classmethod
    def from_parser(cls, parser: dict) -> "Dialect":
        """Build a dialect from the ``parser`` object of a nested table spec."""
        return cls(
            int(parser["field_id_size"]),
            int(parser["field_length_size"]),
            str(parser["record_start_char"]),
            str(parser["record_end_char"]),
        )

    def field_id(self, number: int) -> str:
        """The id text of field ``number``, zero-padded to this dialect's width."""
        return str(number).zfill(self.id_width)


# The two dialects found in the raw files: ``.mpac`` and the legacy ``.lgc`` feed.
MPAC = Dialect(3, 4, "{", "}")
LEGACY = Dialect(2, 3, "<", ">")


@dataclass(frozen=True)
class DialectColumns:
    """A dialect whose parameters may vary per row, as Spark columns."""

    id_width: Column
    length_width: Column
    start: Column
    end: Column


def as_columns(dialect: Dialect | DialectColumns) -> DialectColumns:
    if isinstance(dialect, DialectColumns):
        return dialect
    return DialectColumns(
        F.lit(dialect.id_width), F.lit(dialect.length_width), F.lit(dialect.start), F.lit(dialect.end)
    )


def dialect_by_extension(path: Column) -> DialectColumns:
    """``.lgc`` files use the legacy dialect, everything else the ``.mpac`` one."""
    legacy = path.endswith(".lgc")

    def pick(a, b):
        return F.when(legacy, F.lit(b)).otherwise(F.lit(a))

    return DialectColumns(
        pick(MPAC.id_width, LEGACY.id_width),
        pick(MPAC.length_width, LEGACY.length_width),
        pick(MPAC.start, LEGACY.start),
        pick(MPAC.end, LEGACY.end),
    )


def padded_id(number: int, dialect: Dialect | DialectColumns) -> Column:
    """Field id ``number`` as text, padded to the dialect's id width."""
    d = as_columns(dialect)
    return F.lpad(F.lit(str(number)), d.id_width, "0")


#: Bytes of lines that are decoded at once; the arrays of their fields take some forty times as much.
SLICE_BYTES = 1 << 18

FRAME_TYPE = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("fields", T.MapType(T.StringType(), T.StringType())),
])


class _Characters:
    """The characters of a batch of lines in a row; line ``i`` has those from ``first[i]`` to ``first[i + 1]``."""

    def __init__(self, lines: pa.Array):
        lines = pc.fill_null(lines, "").cast(pa.large_string())
        _, offsets, data = lines.buffers()
        at = np.frombuffer(offsets, np.int64, len(lines) + 1, 8 * lines.offset)
        self.raw = np.frombuffer(data or b"", np.uint8)[at[0] : at[-1]]
        self.codes, self.first, self.byte_at = self.raw, at - at[0], None
        if len(self.raw) and self.raw.max() > 127:
            # Lengths count characters, so bytes are only used to cut the text out.
            self.codes = np.frombuffer(self.raw.tobytes().decode().encode("utf-32-le"), "<u4")
            self.byte_at = np.append(np.flatnonzero(self.raw & 0xC0 != 0x80), len(self.raw))
            self.first = np.searchsorted(self.byte_at, self.first)

    def cut(self, begin: np.ndarray, end: np.ndarray) -> pa.Array:
        """The texts from characters ``begin`` to ``end``."""
        if self.byte_at is not None:
            begin, end = self.byte_at[begin], self.byte_at[end]
        offsets = np.concatenate([[0], np.cumsum(end - begin)])
        text = self.raw[np.repeat(begin - offsets[:-1], end - begin) + np.arange(offsets[-1])]
        return pa.LargeStringArray.from_buffers(len(begin), pa.py_buffer(offsets), pa.py_buffer(text)).cast(pa.string())


def _walk(text: _Characters, rows: np.ndarray, dialect: Dialect, status: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Move through all ``rows`` at once, one field a step; set their ``status`` and yield ``row, id, value, end`` of the fields."""
    codes = np.append(text.codes, 0)
    start, end = (ord(c) if len(c) == 1 else -1 for c in (dialect.start, dialect.end))
    head, places = dialect.id_width + dialect.length_width, np.arange(dialect.length_width)
    worth = 10.0 ** places[::-1]  # a length beyond 2 ** 53 passes the end of any line

    at, stop = text.first[rows], text.first[rows + 1]
    on = (at < stop) & (codes[at] == start)
    rows, at, stop = rows[on], at[on] + 1, stop[on]
    while len(rows):
        done = (at < stop) & (codes[at] == end)
        cut_off = ~done & (stop - at < max(head, 1))
        status[rows[done]], status[rows[cut_off]] = OK, NO_END
        on = ~(done | cut_off)
        rows, at, stop = rows[on], at[on], stop[on]
        digits = codes[(at + dialect.id_width)[:, None] + places].astype(np.int64) - ord("0")
        bad = ((digits < 0) | (digits > 9)).any(axis=1) | (not len(places))
        after = at + head + digits @ worth
        over = ~bad & (after > stop)
        status[rows[bad]], status[rows[over]] = BAD_LENGTH, OVERRUN
        on = ~(bad | over)
        rows, at, stop, after = rows[on], at[on], stop[on], after[on].astype(np.int64)
        yield rows, at, at + head, after
        at = after


def decode_lines(lines: pa.Array, dialects: list[tuple[np.ndarray, Dialect]], ids: frozenset | None = None) -> pa.Array:
    """``status`` and ``fields`` of each line; ``dialects`` says which rows are read how."""
    text, status = _Characters(lines), np.full(len(lines), WRONG_START, object)
    steps = [(row, at, np.full(len(row), d.id_width), value, after) for rows, d in dialects for row, at, value, after in _walk(text, rows, d, status)]
    row, at, width, value, after = (np.concatenate(x) for x in zip(*steps, strict=True)) if steps else [np.empty(0, np.int64)] * 5
    order = np.argsort(row, kind="stable")
    order = order[status[row[order]] == OK]
    row, at, width, value, after = (x[order] for x in (row, at, width, value, after))
    names = text.cut(at, at + width)
    keep = np.ones(len(row), bool) if ids is None else pc.is_in(names, pa.array(sorted(ids), pa.string())).to_numpy(zero_copy_only=False)
    code = names.dictionary_encode()
    code = row * max(len(code.dictionary), 1) + code.indices.to_numpy()
    # Of a repeated id the last value counts.
    _, last = np.unique(code[::-1], return_index=True)
    if len(last) < len(code):
        keep &= np.isin(np.arange(len(code)), len(code) - 1 - last)
    kept = np.flatnonzero(keep)
    offsets = np.searchsorted(row[kept], np.arange(len(lines) + 1))
    fields = pa.MapArray.from_arrays(pa.array(offsets, pa.int32()), names.take(pa.array(kept)), text.cut(value[kept], after[kept]), mask=pa.array(status != OK))
    return pa.StructArray.from_arrays([pa.array(status, pa.string()), fields], ["status", "fields"])


def decode_batch(lines: pa.Array, kinds: pa.Table, ids: frozenset | None = None) -> pa.Array:
    """``status`` and ``fields`` of each line, whose dialect stands in the same row of ``kinds``."""
    sizes = pc.fill_null(pc.binary_length(lines), 0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES)) + 1
    decoded = []
    for a, b in zip([0, *cuts], [*cuts, len(lines)], strict=True):
        part, dialects = kinds.slice(a, b - a), []
        # Few dialects meet in a batch, so each is walked on its own.
        for kind in part.group_by(part.column_names).aggregate([]).to_pylist():
            if None not in kind.values():
                same = [pc.equal(part[name], found) for name, found in kind.items()]
                dialects.append((np.flatnonzero(reduce(pc.and_, same).to_numpy()), Dialect(**kind)))
        decoded.append(decode_lines(lines.slice(a, b - a), dialects, ids))
    return pa.concat_arrays(decoded)


@cache
def _decoder(ids: frozenset | None) -> Callable[..., Column]:
    @arrow_udf(FRAME_TYPE)
    def decode_column(value: pa.Array, id_width: pa.Array, length_width: pa.Array, start: pa.Array, end: pa.Array) -> pa.Array:
        return decode_batch(value, pa.table([id_width, length_width, start, end], ["id_width", "length_width", "start", "end"]), ids)

    return decode_column


def decode(value: Column, dialect: Dialect | DialectColumns, ids: list[str] | None = None) -> Column:
    """Decode one stacked record per row into ``struct<status, fields>``.

    With ``ids``, the field maps keep only those ids (framing is still checked
    over the whole line), which shrinks what crosses from Python to the JVM.
    """
    d = as_columns(dialect)
    return _decoder(None if ids is None else frozenset(ids))(value, d.id_width, d.length_width, d.start, d.end)
