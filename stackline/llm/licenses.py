"""License notices in text: an exact set-similarity join of text blocks with license wording.

A block is a run of words about as long as the template that it is compared with.  Template words are put in order of
their frequency in the whole corpus, rarest first.  A block that holds at least a given share of a template's distinct
words must hold one of its few rarest, so only the surroundings of those words are looked at (prefix filter).  Texts with
too few words, and surroundings with too few words of the template from the one found on, are left out too (length and
positional filter).  No block that reaches the threshold is missed.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackline.llm.word_arrays import WORD_CHARS, HashSet, Words, slices, word_hash
from stackline.sources.tables import read_table

#: Phrases that name a license by themselves.
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))
#: Sentences of license texts and of the headers that those licenses recommend, and customary lines without a text.
NOTICES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mit", "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("apache", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("lgpl", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("bsd", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("cc", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc", "Licensed under CC BY 4.0"),
    ("cc", "Licensed under CC BY-SA 4.0"),
    ("cc", "Licensed under CC BY-NC 4.0"),
)


@dataclass(frozen=True)
class NoticeJoin:
    notices: tuple[tuple[str, str], ...] = NOTICES
    phrases: tuple[tuple[str, str], ...] = PHRASES
    #: The share of a template's distinct words that a block holds.  A block is longer than its template by the inverse.
    containment: float = 0.9


def notice_words(notice: str) -> list[str]:
    return re.findall("[a-z0-9]+", notice.lower())


def template_frequencies(docs: DataFrame, join: NoticeJoin, text_col: str = "text") -> dict[int, int]:
    """How often each template word stands in ``docs``, by its hash."""
    vocabulary = HashSet([word_hash(w) for _, notice in join.notices for w in notice_words(notice)])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary.values), np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                hashes = Words(part.column("text"), WORD_CHARS).hashes()
                found = np.searchsorted(vocabulary.values, hashes[vocabulary.places(hashes)])
                total += np.bincount(found, minlength=len(total))
        yield pa.RecordBatch.from_pydict({"word": vocabulary.values.view(np.int64), "n": total})

    rows = docs.select(docs[text_col].alias("text")).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {r["word"] % 2**64: r["n"] for r in rows}


class _Matcher:
    def __init__(self, join: NoticeJoin, frequencies: dict[int, int]):
        self.join = join
        self.phrases = [([word_hash(w) for w in phrase.split()], label) for phrase, label in join.phrases]
        self.templates = []
        for label, notice in join.notices:
            words = notice_words(notice)
            order = sorted({word_hash(w) for w in words}, key=lambda w: (frequencies.get(w, 0), w))
            need = math.ceil(join.containment * len(order) - 1e-9)
            self.templates.append((label, {w: k for k, w in enumerate(order)}, need, math.ceil(len(words) / join.containment - 1e-9)))
        self.by_rare: dict[int, list[int]] = {}
        for i, (_, order, need, _) in enumerate(self.templates):
            for w in list(order)[: len(order) - need + 1]:
                self.by_rare.setdefault(w, []).append(i)
        self.rare = HashSet(list(self.by_rare))

    def phrase_places(self, hashes: np.ndarray, text: np.ndarray) -> Iterator[tuple[np.ndarray, str]]:
        for phrase, label in self.phrases:
            at = np.flatnonzero(hashes[: max(0, len(hashes) - len(phrase) + 1)] == np.uint64(phrase[0]))
            for k, word in enumerate(phrase):
                at = at[hashes[at + k] == np.uint64(word)]
            yield at[text[at] == text[at + len(phrase) - 1]], label

    def notices(self, hashes: np.ndarray, text: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, str, float]]:
        """``text, label, containment`` for every block that reaches a template's threshold, by the rarest word that it holds."""
        for at in self.rare.places(hashes).tolist():
            doc, rare = int(text[at]), int(hashes[at])
            for i in self.by_rare[rare]:
                label, order, need, block = self.templates[i]
                a, b = max(int(first[doc]), at - block + 1), min(int(first[doc + 1]), at + block)
                if first[doc + 1] - first[doc] < need:
                    continue
                # Blocks that hold a rarer word of the template are found from there.
                found = [(k, order[w]) for k, w in enumerate(hashes[a:b].tolist()) if order.get(w, -1) >= order[rare]]
                if len({w for _, w in found}) >= need:
                    most = _most_distinct(found, block)
                    if most >= need:
                        yield doc, label, most / len(order)


def _most_distinct(found: list[tuple[int, int]], block: int) -> int:
    """The most different words within any ``block`` places; ``found`` has places, ascending, and words."""
    held: Counter[int] = Counter()
    most = start = 0
    for place, word in found:
        held[word] += 1
        while found[start][0] <= place - block:
            gone = found[start][1]
            held[gone] -= 1
            if not held[gone]:
                del held[gone]
            start += 1
        most = max(most, len(held))
    return most


def license_labels(docs: DataFrame, join: NoticeJoin = NoticeJoin(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Phrase places and license labels for each row of ``docs``; null and empty texts have none.

    ``score`` is 1 where a phrase names the license, else the greatest share of a notice found, or 0 without any.
    """
    matcher = _Matcher(join, template_frequencies(docs, join, text_col))
    names = [id_col, "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = Words(part.column("text"), WORD_CHARS)
                hashes, text, n = words.hashes(), words.text_of_word(), words.n_texts
                places: list[list[int]] = [[] for _ in range(n)]
                base, more, score = [set() for _ in range(n)], [set() for _ in range(n)], np.zeros(n)
                for at, label in matcher.phrase_places(hashes, text):
                    for place, doc in zip((at - words.first[text[at]]).tolist(), text[at].tolist(), strict=True):
                        places[doc].append(place)
                        base[doc].add(label)
                        score[doc] = 1.0
                for doc, label, share in matcher.notices(hashes, text, words.first):
                    more[doc].add(label)
                    score[doc] = max(score[doc], share)
                columns = [
                    pa.array(words.counts),
                    pa.array([len(p) for p in places]),
                    pa.array([min(p, default=None) for p in places], pa.int64()),
                    pa.array([max(p, default=None) for p in places], pa.int64()),
                    pa.array([",".join(sorted(b)) for b in base]),
                    pa.array([",".join(sorted(b | m)) for b, m in zip(base, more, strict=True)]),
                    pa.array(score),
                ]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names)

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return docs.select(docs[id_col], docs[text_col].alias("text")).mapInArrow(run, schema)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every document."""
    return license_labels(read_table(spark, folder, "documents"))
