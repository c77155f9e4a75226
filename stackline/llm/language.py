"""Language identification with error-correcting output codes.

Every language has a codeword of bits.  For each bit, a binary classifier over character trigrams decides between
the languages that have it set and those that have not.  A text gets the language whose codeword agrees best with all
classifiers, each weighing in with its own confidence, so that a few wrong bits do no harm.  Two codewords that fit
almost equally well mark the text as ambiguous.

All classifiers derive from one table of trigram counts by language, which a single distributed pass collects from all
labelled texts.  Its size depends on the number of languages alone.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stackline.llm.word_arrays import slices
from stackline.sources.tables import read_table

BUCKETS = 1 << 13
#: Texts whose trigrams are counted together (64 kB of counts each).
TOGETHER = 256
#: For a text without letters, and for any text when nothing was learned.
UNKNOWN = "und"


@cache
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """For each code point, whether it is a letter, and whether it is a letter or a mark that belongs to one."""
    kinds = np.array([unicodedata.category(chr(code))[0] for code in range(sys.maxunicode + 1)])
    return kinds == "L", (kinds == "L") | (kinds == "M")


def _trigrams(texts: list[str | None]) -> np.ndarray:
    """Counts of hashed trigrams of lower-case letters, with anything else as one blank, for each text."""
    counts = np.zeros((len(texts), BUCKETS), np.float32)
    for row, text in zip(counts, texts, strict=True):
        code = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        letters, parts = _letters()
        code = np.where(parts[code], code, np.uint32(32)) if letters[code].any() else code[:0]
        code = np.concatenate([[np.uint32(32)], code, [np.uint32(32)]]).astype(np.uint32)
        gram = (code[:-2] * np.uint32(0x9E3779B1) + code[1:-1]) * np.uint32(0x85EBCA77) + code[2:]
        gram = gram[code[1:-1] != 32]
        gram *= np.uint32(0xC2B2AE3D)
        row += np.bincount(gram >> np.uint32(32 - 13), minlength=BUCKETS)
    return counts


def codewords(n: int) -> np.ndarray:
    """``n`` rows of +1 and -1.  Up to seven languages get every possible split; more get random bits, well apart."""
    if n <= 1:
        return np.ones((n, 1))
    if n <= 7:
        splits = np.arange(1, 2 ** (n - 1))
        return np.where((splits[None, :] >> np.arange(n)[:, None]) & 1, 1, -1)
    bits = int(np.ceil(10 * np.log2(n)))
    rng = np.random.default_rng(11)
    tries = [np.where(rng.random((n, bits)) < 0.5, 1, -1) for _ in range(50)]
    return min(tries, key=lambda m: (m @ m.T - bits * np.eye(n)).max())


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    codes: np.ndarray  # language, bit
    weights: np.ndarray  # bucket, bit: log odds of a trigram

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """For each text: language, score from 0 to 1, and whether the next language is almost as likely."""
        counts = _trigrams(texts)
        total = counts.sum(axis=1)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
        margins = counts @ self.weights / np.maximum(total, 1)[:, None] * np.minimum(total, 50)[:, None] ** 0.5
        # Loss-weighted decoding: each bit costs its logistic loss against the codeword.
        loss = np.logaddexp(0, -margins[:, None, :] * self.codes).sum(axis=2)
        fit = np.exp(loss.min(axis=1, keepdims=True) - loss)
        share = np.sort(fit / fit.sum(axis=1, keepdims=True), axis=1)
        best = [self.languages[k] if n else UNKNOWN for k, n in zip(loss.argmin(axis=1), total, strict=True)]
        close = share[:, -1] - share[:, -2] < 0.2 if len(self.languages) > 1 else np.zeros(len(texts), bool)
        return best, np.where(total > 0, share[:, -1], 0.0), close & (total > 0)


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit the classifiers on every row of ``docs`` with a language; rows without text add nothing."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, "text"):
                for a in range(0, part.num_rows, TOGETHER):
                    rows = part.slice(a, TOGETHER)
                    counts, langs = _trigrams(rows.column("text").to_pylist()), np.array(rows.column("lang").to_pylist(), object)
                    # Long texts count as their share of trigrams, up to a weight, so that none of them decides.
                    counts *= (np.minimum(counts.sum(axis=1), 1000) / np.maximum(counts.sum(axis=1), 1))[:, None]
                    for lang in set(langs):
                        seen[lang] = seen.get(lang, 0) + counts[langs == lang].sum(axis=0, dtype=np.float64)
        for lang, total in seen.items():
            filled = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(filled), "bucket": filled, "n": total[filled]})

    texts = docs.select(docs[text_col].alias("text"), docs[lang_col].cast("string").alias("lang")).where("lang is not null and text is not null")
    table = texts.mapInArrow(count, "lang string, bucket long, n double").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = tuple(sorted(table["lang"].unique()))
    counts = np.zeros((len(languages), BUCKETS))
    counts[np.searchsorted(languages, table["lang"]) if len(table) else [], table["bucket"].astype(int)] = table["n"]
    shares = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    weights = np.zeros((BUCKETS, codes.shape[1] if len(languages) else 1))
    if len(languages) > 1:
        for bit in range(codes.shape[1]):
            on = codes[:, bit] > 0
            weights[:, bit] = np.log(shares[on].mean(axis=0)) - np.log(shares[~on].mean(axis=0))
    return LanguageModel(languages, codes, weights.astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel, *keep: Column, text_col: str = "text") -> DataFrame:
    """Columns ``keep``, then ``lang_pred, score, ambiguous`` for each row; texts without a letter are ``und`` with score 0."""
    chosen = docs.select(*keep, docs[text_col].alias("text"))
    names = [*chosen.columns[:-1], "lang_pred", "score", "ambiguous"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                for a in range(0, part.num_rows, TOGETHER):
                    rows = part.slice(a, TOGETHER)
                    found = model.predict(rows.column("text").to_pylist())
                    yield pa.RecordBatch.from_arrays([*rows.columns[:-1], *map(pa.array, found)], names)

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in chosen.schema.fields[:-1])
    return chosen.mapInArrow(run, fields + "lang_pred string, score double, ambiguous boolean")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; the rest is marked as held out."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(docs["doc_id"].cast("string").cast("binary")) % 3 == 1
    return identify(docs, learn_languages(docs.where(~held_out)), docs["doc_id"], held_out.alias("held_out"))
