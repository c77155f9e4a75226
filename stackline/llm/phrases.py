"""Phrases of a corpus whose words stand together far more often than apart.

Counts come from a weighted graph.  Every word starts one edge: itself and the words after it, up to the greatest length.
Edges are cut where a piece of text ends.  Equal edges are added up, and their weight flows to every phrase that they begin
with.  So only one row for each distinct edge moves, and shorter phrases are never counted by themselves.

Most edges of a corpus occur once.  So words, pairs and then triples are counted first, as hashes, and a table of fixed
size marks those that may be frequent enough.  Edges also end where one is not marked: no phrase across it can be frequent.
Two hashes may share a mark, and a very large corpus may set most of them, which costs work but changes no count.

Where one frequent edge always leads to the next, the edges form an unbroken path.  Such paths are joined into the whole
passage, which tells set wording from phrases that stand in many contexts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stackline.llm.hot_join import join_facts
from stackline.llm.saved import saved
from stackline.llm.word_arrays import Words, mix, slices
from stackline.sources.tables import read_table

#: Marks in the table of frequent words, pairs and triples, as a power of 2: 16 MB.
MARK_BITS = 27
#: Bytes of text whose hashes meet in one task, about, and of texts that are read together.
PART_BYTES = 16 << 20
SLICE_BYTES = 2 << 20

PIECE_ENDS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
WORD_BYTES = ~(PIECE_ENDS | np.isin(np.arange(256), list(b" \t")))
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


@dataclass(frozen=True)
class Mining:
    """Phrases of 2 to ``longest`` words with at least ``least`` occurrences; the ``most`` best of each language count.

    A phrase gives way to a longer one that contains it and has at least ``inside_percent`` of its occurrences.
    """

    longest: int = 4
    least: int = 30
    inside_percent: int = 80
    most: int = 2_000


def marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes >> np.uint64(64 - MARK_BITS)
    return marks[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 > 0


class Pieces(Words):
    """Words with A-Z in lower case; ``joined`` says which are followed by another word of their piece."""

    def __init__(self, texts: pa.Array):
        super().__init__(texts, WORD_BYTES)
        self.joined = np.ones(len(self.starts), bool)
        last = np.append(self.first[1:], np.searchsorted(self.starts, np.flatnonzero(PIECE_ENDS[self.raw]))) - 1
        self.joined[last[last >= 0]] = False
        self.own = self.hashes()

    def runs(self, size: int, first: np.ndarray) -> np.ndarray:
        """Hashes of the runs of ``size`` words from ``first`` on."""
        return mix(sum((self.own[first + k] * np.uint64(2 * k * k + 6 * k + 3) for k in range(size)), np.uint64(size)))

    def words_and_pairs(self) -> np.ndarray:
        return np.concatenate([self.runs(1, np.arange(len(self.own))), self.runs(2, np.flatnonzero(self.joined))])

    def marked_on(self, marks: np.ndarray) -> np.ndarray:
        """Words that form a marked pair with the next one."""
        goes_on = self.joined.copy()
        goes_on[goes_on] = marked(marks, self.runs(2, np.flatnonzero(goes_on)))
        return goes_on

    def triples(self, marks: np.ndarray) -> np.ndarray:
        """Hashes of all triples whose two pairs are marked."""
        goes_on = self.marked_on(marks)
        return self.runs(3, np.flatnonzero(goes_on[:-1] & goes_on[1:]))

    def edges(self, marks: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
        """How many words the edge of each word has, and a hash of them."""
        n, goes_on = len(self.own), self.marked_on(marks)
        through = np.append(goes_on[:-1] & goes_on[1:], False)
        through[through] = marked(marks, self.runs(3, np.flatnonzero(through)))
        inside = marked(marks, self.runs(1, np.arange(n)))
        length, total = inside.astype(np.int64), np.where(inside, self.own, np.uint64(0))
        for k in range(1, min(longest, n)):
            inside = inside[: n - k] & (goes_on[: n - k] if k == 1 else through[k - 2 : n - 2])
            length[: n - k] += inside
            total[: n - k] += np.where(inside, self.own[k:] * np.uint64(2 * k * k + 6 * k + 3), np.uint64(0))
        return length, total

    def phrases(self, first: np.ndarray, length: np.ndarray) -> pa.Array:
        """The text of ``length`` words from ``first`` on, with one space between words."""
        begin = self.starts[np.minimum(first, len(self.starts) - 1)]
        size = np.where(length > 0, self.ends[first + np.maximum(length, 1) - 1] - begin, 0)
        ends = np.cumsum(size)
        at = np.repeat(begin - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)
        inside = self.inside[at]
        keep = inside | self.inside[at - 1]  # the first of several spaces
        text = np.where(inside, _LOWER[self.raw[at]], 32).astype(np.uint8)[keep]
        offsets = np.concatenate([[0], np.cumsum(keep)])[np.concatenate([[0], ends])].astype(np.int64)
        return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(text)).cast(pa.string())


def frequent_marks(texts: DataFrame, least: int, hashes_of: Callable[[Pieces], np.ndarray]) -> np.ndarray:
    """One bit for each range of hashes, set where one hash in it occurs at least ``least`` times in all ``texts``.

    Hashes are dealt by their first bits, and the next 32 bits tell them apart: the more text, the more parts and bits.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    part_bits = min(MARK_BITS - 3, (size // PART_BYTES).bit_length())
    schema = pa.schema([("part", pa.int32()), ("hashes", pa.binary()), ("n", pa.binary())])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text", SLICE_BYTES):
                hashes, n = np.unique(hashes_of(Pieces(rows.column("text"))), return_counts=True)
                part = (hashes >> np.uint64(32) >> np.uint64(32 - part_bits)).astype(np.int64)
                rest = (hashes << np.uint64(part_bits) >> np.uint64(32)).astype(np.uint32)
                cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
                found = [{"part": int(part[a]), "hashes": rest[a:b].tobytes(), "n": n[a:b].astype(np.uint32).tobytes()} for a, b in pairwise(cuts) if b > a]
                yield pa.RecordBatch.from_pylist(found, schema)

    def mark(table: pa.Table) -> pa.Table:
        hashes, n = (np.frombuffer(b"".join(table.column(c).to_pylist()), np.uint32) for c in ("hashes", "n"))
        order = np.argsort(hashes)
        hashes = hashes[order]
        starts = np.append(0, np.flatnonzero(np.diff(hashes)) + 1)
        often = hashes[starts[np.add.reduceat(n[order].astype(np.int64), starts) >= least]]
        bits = np.zeros(1 << (MARK_BITS - part_bits), bool)
        bits[often.astype(np.int64) >> (32 - MARK_BITS + part_bits)] = True
        return pa.table({"part": table.column("part")[:1], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    marks = np.zeros(1 << (MARK_BITS - 3), np.uint8)
    each = len(marks) >> part_bits
    for row in texts.mapInArrow(count, "part int, hashes binary, n binary").groupBy("part").applyInArrow(mark, "part int, bits binary").collect():
        marks[row["part"] * each : (row["part"] + 1) * each] = np.frombuffer(row["bits"], np.uint8)
    return marks


def phrase_counts(docs: DataFrame, mining: Mining, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``lang, phrase, n`` for every phrase of up to ``longest`` words with ``least`` occurrences; the empty phrase counts all words."""
    texts = docs.select(F.coalesce(docs[lang_col], F.lit("und")).alias("lang"), docs[text_col].alias("text")).where("text is not null")
    marks = frequent_marks(texts.select("text"), mining.least, Pieces.words_and_pairs)
    marks |= frequent_marks(texts.select("text"), mining.least, partial(Pieces.triples, marks=marks))

    def edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text", SLICE_BYTES):
                words = Pieces(rows.column("text"))
                if not len(words.starts):
                    continue
                langs = rows.column("lang").dictionary_encode()
                lang = langs.indices.to_numpy()[words.text_of_word()].astype(np.uint64)
                length, total = words.edges(marks, mining.longest)
                _, first, n = np.unique(mix(total + length.astype(np.uint64)) + lang, return_index=True, return_counts=True)
                names = langs.dictionary.take(pa.array(lang[first].astype(np.int64)))
                yield pa.RecordBatch.from_arrays([names, words.phrases(first, length[first]), pa.array(n)], ["lang", "phrase", "n"])

    added = texts.mapInArrow(edges, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    # An edge's weight flows to all phrases that it begins with; edges cut short bring what the longer ones lack.
    begins = F.array_distinct(F.array(F.lit(""), *(F.substring_index("phrase", " ", k) for k in range(1, mining.longest + 1))))
    flows = added.select("lang", F.explode(begins).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return saved(flows.where((F.col("n") >= mining.least) | (F.col("phrase") == "")), "phrase_counts")


def _words(phrase: str = "phrase") -> Column:
    return F.when(F.col(phrase) == "", 0).otherwise(F.size(F.split(phrase, " ")))


def without_contained(counts: DataFrame, mining: Mining) -> DataFrame:
    """``lang, phrase, a``: phrases of two words or more that no longer phrase nearly always contains."""
    words = F.split("phrase", " ")
    ranges = [(start, n) for n in range(2, mining.longest) for start in range(mining.longest - n + 1)]
    parts = F.array(*(F.when((F.size(words) >= start + n) & (F.size(words) > n), F.array_join(F.slice(words, start + 1, n), " ")) for start, n in ranges))
    phrases = counts.where(_words() >= 2)
    around = phrases.select("lang", F.explode(F.array_compact(parts)).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("around"))
    given_way = F.col("around").isNotNull() & (F.col("around") * F.lit(100).cast("decimal(5)") >= F.col("n") * F.lit(mining.inside_percent).cast("decimal(5)"))
    return phrases.join(around, ["lang", "phrase"], "left").where(~given_way).select("lang", "phrase", F.col("n").alias("a"))


def passages(counts: DataFrame, longest: int) -> DataFrame:
    """``lang, phrase, passage``: for phrases of ``longest`` words that lie on an unbroken path, the whole wording of that path.

    Two phrases follow each other if they share all words but one, and these shared words occur nowhere else.  The ends of the
    paths are found by steps that double in length, so their number is the logarithm of the longest passage.
    """
    edges, nodes = counts.where(_words() == longest), counts.where(_words() == longest - 1)
    enter = edges.select("lang", F.substring_index("phrase", " ", 1 - longest).alias("node"), "n", "phrase")
    leave = edges.select("lang", F.substring_index("phrase", " ", longest - 1).alias("node"), "n", F.col("phrase").alias("next"))
    alone = nodes.select("lang", F.col("phrase").alias("node"), "n")
    keys = ["lang", "node", "n"]
    follows = saved(enter.join(alone, keys).join(leave, keys).select("lang", "phrase", "next"), "follows")
    ends = follows.select("lang", F.col("next").alias("phrase")).join(follows, ["lang", "phrase"], "left_anti")
    # "steps" edges lead from each phrase to "next"; a path's last phrase leads to itself.
    last = ends.select("lang", "phrase", F.col("phrase").alias("next"), F.lit(0).cast("long").alias("steps"))
    paths = saved(follows.withColumn("steps", F.lit(1).cast("long")).unionByName(last), "paths")
    ended = paths.where("steps = 0").select("lang", F.col("phrase").alias("next"))
    while not paths.join(ended, ["lang", "next"], "left_anti").isEmpty():
        on = paths.select("lang", F.col("phrase").alias("next"), F.col("next").alias("then"), F.col("steps").alias("more"))
        paths = saved(paths.join(on, ["lang", "next"]).select("lang", "phrase", F.col("then").alias("next"), (F.col("steps") + F.col("more")).alias("steps")), "paths")
    step = F.struct((-F.col("steps")).alias("place"), "phrase")
    whole = paths.groupBy("lang", "next").agg(F.sort_array(F.collect_list(step)).alias("steps"))
    words = F.transform(F.slice("steps", 2, F.size("steps")), lambda x: F.substring_index(x["phrase"], " ", -1))
    text = F.array_join(F.concat(F.array(F.get("steps", F.lit(0))["phrase"]), words), " ")
    return paths.join(whole.select("lang", "next", text.alias("passage")), ["lang", "next"]).select("lang", "phrase", "passage")


def collocations(docs: DataFrame, mining: Mining = Mining(), text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score, passage`` of each language's best phrases.

    Texts are split into pieces at ``.,;:!?`` and line ends, and those into words at spaces and tabs.  A phrase occurs ``a``
    times among the ``n`` words of its language.  Cut into two parts that occur ``l`` and ``r`` times, it scores
    ``2,000,000 * a / (l + r)``, rounded down; the lowest cut counts, and of equal ones the first.  Ties in rank go to the
    more frequent phrase, then by the order of the text's bytes.  ``passage`` is set where the phrase is part of longer set
    wording.  Null and empty texts have no words, a null language is ``und``, and repeated rows count each.
    """
    counts = phrase_counts(docs, mining, text_col, lang_col)
    words = F.split("phrase", " ")
    cut = lambda k: F.struct(k.alias("k"), F.array_join(F.slice(words, 1, k), " ").alias("left"), F.array_join(F.slice(words, k + 1, F.size(words)), " ").alias("right"))
    cuts = saved(without_contained(counts, mining).select("lang", "phrase", "a", F.inline(F.transform(F.sequence(F.lit(1), F.size(words) - 1), cut))), "cuts")
    part = lambda name, n: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    sides = saved(join_facts(cuts, part("left", "l"), ["lang", "left"], "l"), "left_parts")
    sides = join_facts(sides, part("right", "r"), ["lang", "right"], "r")
    sides = sides.withColumn("score", F.expr("2000000BD * cast(a as decimal(19)) div (cast(l as decimal(19)) + cast(r as decimal(19)))"))
    lowest = sides.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    best = lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= mining.most)
    total = counts.where("phrase = ''").select("lang", "n")
    found = best.join(total, "lang").join(passages(counts, mining.longest), ["lang", "phrase"], "left")
    return found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score", "passage")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 most strongly bound phrases of each language of table ``documents``."""
    return collocations(read_table(spark, folder, "documents"))
