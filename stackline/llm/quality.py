"""Compression bands: texts that compress far too well or hardly at all are not prose.

zstandard shrinks ordinary prose by a factor that depends mostly on the length
of the text.  Repeated phrases and boilerplate shrink much further; random
strings, encoded data and keys hardly shrink.  A text is measured as a whole
and again in chunks of fixed size, so that a long text cannot hide a bad part
behind a good one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from stackline.llm.word_arrays import Words, slices
from stackline.sources.tables import read_table

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_SPACE = " \t\n\v\f\r"


@dataclass(frozen=True)
class CompressionBands:
    """Limits of compressed size over size.

    ``bands``: (bytes from which it holds, least ratio, greatest ratio of ASCII text, greatest ratio of other text).  Short
    texts carry the format's own bytes, so their ratios lie higher.  Encoded data and keys are ASCII: random text of 64
    letters falls from 1.02 at 120 bytes to 0.83 at 500 and 0.75 at 2,000, and each limit lies below what it reaches at the
    end of the band.  Short prose of many letters, such as Korean, compresses as little, so other text has wider limits.
    Whole texts shorter than the first band pass.
    """

    bands: tuple[tuple[int, float, float, float], ...] = (
        (100, 0.35, 1.00, 1.30),
        (120, 0.35, 0.96, 1.30),
        (150, 0.35, 0.92, 1.30),
        (200, 0.35, 0.88, 1.00),
        (300, 0.35, 0.84, 1.00),
        (400, 0.35, 0.81, 1.00),
        (500, 0.30, 0.78, 0.85),
        (700, 0.30, 0.76, 0.85),
        (1_000, 0.30, 0.72, 0.85),
        (2_000, 0.25, 0.72, 0.72),
        (8_000, 0.20, 0.70, 0.70),
        (32_000, 0.15, 0.70, 0.70),
    )
    #: Text with a smaller share of other bytes than this counts as ASCII.
    other_bytes: float = 0.1
    chunk_bytes: int = 4_096
    most_bad_chunks: float = 0.25
    level: int = 3
    min_words: int = 10
    most_repeated_percent: int = 20

    def passes(self, size: np.ndarray, ratio: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Whether texts of ``size`` bytes, ``other`` of them not ASCII, compress like prose."""
        low, high = np.zeros(len(size)), np.full(len(size), np.inf)
        plain = other < self.other_bytes * size
        for least, a, b, c in self.bands:
            low, high = np.where(size >= least, a, low), np.where(size >= least, np.where(plain, b, c), high)
        return (ratio >= low) & (ratio <= high)


def measure(texts: pa.Array, rules: CompressionBands) -> dict[str, np.ndarray]:
    """Counts, compression ratios and the verdict for each text; null counts as empty."""
    words = Words(texts, lower=False)
    raw, at = words.raw, words.text_at
    size = np.diff(at)
    n_repeat = _repeated_words(words)
    compress = zstandard.ZstdCompressor(level=rules.level).compress
    whole, bad = np.ones(words.n_texts), np.zeros(words.n_texts)
    other = words.per_text(raw >= 0x80)
    data = memoryview(raw)
    for i in np.flatnonzero(size):
        whole[i] = len(compress(data[at[i] : at[i + 1]])) / size[i]
        # The last chunk is a full one too: it reaches back over bytes of the one before.
        cuts = np.arange(at[i], at[i + 1], rules.chunk_bytes)
        if len(cuts) > 1:
            cuts = np.minimum(cuts, at[i + 1] - rules.chunk_bytes)
            ratios = np.array([len(compress(data[a : a + rules.chunk_bytes])) for a in cuts]) / rules.chunk_bytes
            others = np.array([np.count_nonzero(raw[a : a + rules.chunk_bytes] >= 0x80) for a in cuts])
            bad[i] = 1 - rules.passes(np.full(len(cuts), rules.chunk_bytes), ratios, others).mean()
    lines = ([x for x in t.split("\n") if x.strip(_SPACE)] if t and "\n" in t else () for t in texts.to_pylist())
    base_failed = (words.counts < rules.min_words) | (100 * n_repeat > rules.most_repeated_percent * words.counts)
    return {
        "n_words": words.counts,
        "word_chars": words.per_text(words.inside & ((raw & 0xC0) != 0x80)),
        "n_symbols": words.per_text(_SYMBOLS[raw]),
        "n_dup_lines": np.fromiter((len(x) - len(set(x)) for x in lines), np.int64, words.n_texts),
        "n_repeat_words": n_repeat,
        "base_failed": base_failed,
        "kept": ~base_failed & rules.passes(size, whole, other) & (bad <= rules.most_bad_chunks),
        "ratio": whole,
        "bad_chunks": bad,
    }


def _repeated_words(words: Words) -> np.ndarray:
    """Words of each text that lie in a run of five words found twice or more in it."""
    runs, place = words.shingles(5, short=False)
    text = words.text_of_word()
    keyed = runs + text[place].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    ordered = np.sort(keyed)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    covered = np.zeros(len(text) + 5, bool)
    if len(twice):
        likely = np.zeros(1 << 16, bool)
        likely[twice >> np.uint64(48)] = True
        found = np.flatnonzero(likely[keyed >> np.uint64(48)])
        found = found[twice[np.minimum(np.searchsorted(twice, keyed[found]), len(twice) - 1)] == keyed[found]]
        for k in range(5):
            covered[place[found] + k] = True
    return np.bincount(text[covered[: len(text)]], minlength=words.n_texts)


MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, ratio double, bad_chunks double"
)


def quality_measures(docs: DataFrame, rules: CompressionBands = CompressionBands(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of :func:`measure` for each row of ``docs``; other columns are not read.

    Null and empty texts have no words and are not kept.  Repeated rows each give a row.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = measure(part.column("text"), rules)
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, found.values())], [id_col, *found])

    return docs.select(docs[id_col], docs[text_col].alias("text")).mapInArrow(run, f"`{id_col}` {kind}, {MEASURES}")


def keep_prose(docs: DataFrame, rules: CompressionBands = CompressionBands(), text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text the rules keep, with all their columns, in one pass and without a shuffle."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                yield part.filter(pa.array(measure(part.column(text_col), rules)["kept"]))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, compression ratios and the verdict for every document."""
    return quality_measures(read_table(spark, folder, "documents"))
