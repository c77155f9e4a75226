"""Packing documents into token sequences of fixed length: dominance reduction, then best fit.

Only the lengths matter for what fits with what, and a length is at most the capacity.  So the whole corpus is one
table of counts by length, a few thousand numbers at any size, and whole multitudes of pieces are placed at once:

1. Dominance (after Martello and Toth): for the longest piece left, some small set of partners can be shown to be at
   least as good as any other filling of its sequence, such as a partner that fills it exactly.  Those are fixed for good.
2. The pieces that no rule settles go, longest first, into the fullest sequence that still holds them.

The resulting patterns say how many sequences hold which lengths.  Each piece finds its place from its number among
the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stackline.llm.saved import saved
from stackline.llm.word_arrays import Words, slices
from stackline.sources.tables import read_table

#: Bytes that a worker's known words and their ids may take before all but those of the present texts go.
KEPT_BYTES = 48 << 20
#: Bytes of texts that are encoded together.
SLICE_BYTES = 1 << 20
#: Pieces of one length that are numbered together; more are split.
RANK_ROWS = 50_000


class WordTokenizer:
    """Ids of texts by a tokenizer that never joins words across white space: each distinct word is encoded once."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.encode = self.tokenizer.encode_batch_fast
        self.mark = self._each(["\x01"])[0][0]
        self._forget()

    def _forget(self) -> None:
        # Hashes of known words in order, and where each one's ids begin and end in "ids".
        self.words, self.begin, self.end = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def largest_id(self) -> int:
        return max(self.tokenizer.get_vocab().values())

    def encode_texts(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each followed by ``end_id``, and where each text begins."""
        words = Words(texts, lower=False)
        distinct, first, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
        if self.words.nbytes * 3 + self.ids.nbytes > KEPT_BYTES:
            self._forget()
        new = ~np.isin(distinct, self.words, assume_unique=True)
        self._learn(distinct[new], words, first[new])
        at = np.searchsorted(self.words, distinct)
        begin, size = self.begin[at][which], (self.end - self.begin)[at][which]

        total = np.concatenate([[0], np.cumsum(size)])
        starts = total[words.first] + np.arange(words.n_texts + 1)
        out = np.full(starts[-1], end_id, np.uint32)
        inside = np.ones(len(out), bool)
        inside[starts[1:] - 1] = False
        out[inside] = self.ids[np.repeat(begin - total[:-1], size) + np.arange(total[-1])]
        return out, starts

    def _each(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.encode(texts, add_special_tokens=False)]

    def _learn(self, hashes: np.ndarray, words: Words, places: np.ndarray) -> None:
        """Encode many words as one text, with a control character between them, which costs less than one by one."""
        raw = words.raw.tobytes()
        texts = [raw[a:b] for a, b in zip(words.starts[places].tolist(), words.ends[places].tolist(), strict=True)]
        odd = np.array([b"\x01" in w for w in texts], bool)
        order = np.argsort(odd, kind="stable")
        ids, sizes = [self.ids], []
        plain = [texts[i] for i in order[: len(order) - odd.sum()]]
        for a in range(0, len(plain), 1_000):
            found = self._each([b" \x01 ".join(plain[a : a + 1_000]).decode()])[0]
            is_mark = found == self.mark
            ids.append(found[~is_mark])
            cuts = np.flatnonzero(is_mark)
            sizes.append(np.diff(np.concatenate([[-1], cuts, [len(found)]])) - 1)
        single = self._each([texts[i].decode() for i in order[len(plain) :]])
        size = np.concatenate([np.empty(0, np.int64), *sizes, [len(x) for x in single]]).astype(np.int64)
        end = len(self.ids) + np.cumsum(size)
        self.ids = np.concatenate([*ids, *single])
        known = np.concatenate([self.words, hashes[order]])
        rank = np.argsort(known)
        self.words, self.begin, self.end = known[rank], np.concatenate([self.begin, end - size])[rank], np.concatenate([self.end, end])[rank]


@lru_cache(1)
def tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for each worker process, with the words it has seen so far."""
    return WordTokenizer(definition)


def token_pieces(docs: DataFrame, definition: str, capacity: int, end_id: int = 0, ids_type: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, piece, start, length, ids_crc32`` for each piece of each document, and ``ids`` if they have a type.

    Type ``smallint`` holds the last 16 bits of the ids, type ``int`` all.

    A document is its text's ids and ``end_id``; a null or empty text has that one id.  Documents longer than
    ``capacity`` are cut into pieces of that length, of which the last may be shorter.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                ids, starts = tokenizer(definition).encode_texts(part.column("text"), end_id)
                pieces = -(-np.diff(starts) // capacity)
                doc = np.repeat(np.arange(len(pieces)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                begin = starts[doc] + piece * capacity
                end = np.minimum(begin + capacity, starts[doc + 1])
                held = memoryview(ids.tobytes())
                checks = [zlib.crc32(held[4 * a : 4 * b]) for a, b in zip(begin.tolist(), end.tolist(), strict=True)]
                arrays = [part.column(0).take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(piece * capacity), pa.array(end - begin), pa.array(checks, pa.int64())]
                if ids_type:
                    kept = ids.astype(np.uint16).view(np.int16) if ids_type == "smallint" else ids.view(np.int32)
                    arrays.append(pa.ListArray.from_arrays(pa.array(np.append(begin, len(ids)), pa.int32()), pa.array(kept)))
                yield pa.RecordBatch.from_arrays(arrays, names)

    names = [id_col, "piece", "start", "length", "ids_crc32"] + ["ids"] * bool(ids_type)
    schema = f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long" + (f", ids array<{ids_type}>" if ids_type else "")
    return docs.select(docs[id_col], docs[text_col].alias("text")).mapInArrow(run, schema)


Pattern = tuple[tuple[int, int], ...]  # (length, how many of it), in order


def reduce_by_dominance(counts: np.ndarray) -> list[tuple[Pattern, int]]:
    """Take provably best sequences out of ``counts`` (by length up to the capacity) and return them with their number."""
    capacity, fixed = len(counts) - 1, []
    for length in range(capacity, 0, -1):
        while counts[length]:
            rest = capacity - length
            counts[length] -= 1  # the partners are sought among the others
            partners = np.flatnonzero(counts[: rest + 1])
            smallest = np.repeat(partners[:3], np.minimum(counts[partners[:3]], 3))[:3]
            counts[length] += 1
            if not len(partners):
                times, pattern = int(counts[length]), ((length, 1),)
            else:
                best = int(partners[-1])
                settled = best == rest or len(smallest) < 2 or smallest[:2].sum() > rest
                if not settled and (len(smallest) < 3 or smallest.sum() > rest):
                    settled = best >= _best_pair(counts, partners, length, rest)
                if not settled:
                    break
                same = best == length
                times = int(counts[length]) // 2 if same else int(min(counts[length], counts[best]))
                pattern = ((length, 2),) if same else ((length, 1), (best, 1))
            for size, n in pattern:
                counts[size] -= n * times
            fixed.append((pattern, times))
    return fixed


def _best_pair(counts: np.ndarray, partners: np.ndarray, length: int, rest: int) -> int:
    """The greatest sum of two pieces, other than one of ``length``, that fits into ``rest``."""
    best = 0
    for a in partners:
        others = partners[partners <= min(a, rest - a)]
        if len(others) and others[-1] == a and counts[a] - (a == length) < 2:
            others = others[:-1]
        if len(others):
            best = max(best, int(a + others[-1]))
    return best


def best_fit(counts: np.ndarray) -> list[tuple[Pattern, int]]:
    """Place all pieces, longest first, each into the open sequence with the least room that holds it."""
    capacity = len(counts) - 1
    room: dict[int, list[tuple[Pattern, int]]] = {}
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            fits = min((r for r in room if r >= length), default=capacity)
            each = fits // length
            pattern, n = room[fits].pop() if fits in room else ((), -(-left // each))
            if fits in room and not room[fits]:
                del room[fits]
            full = min(n, left // each)
            if not full:  # the last pieces go into one sequence
                full, each = 1, left
            if n > full:
                if pattern:
                    room.setdefault(fits, []).append((pattern, n - full))
            left -= full * each
            room.setdefault(fits - each * length, []).append((pattern + ((length, each),), full))
    return [x for group in room.values() for x in group]


def pack(counts: np.ndarray) -> dict[str, np.ndarray]:
    """Places for all pieces: those of ``length`` numbered from ``begin`` take sequences from ``sequence`` on, at ``offset``."""
    counts = counts.copy()
    patterns = reduce_by_dominance(counts) + best_fit(counts)
    given = np.zeros(len(counts), np.int64)
    rows, sequence = [], 0
    for pattern, times in patterns:
        offset = 0
        for length, n in pattern:
            for _ in range(n):
                rows.append((length, given[length], sequence, offset))
                given[length] += times
                offset += length
        sequence += times
    rows.sort()
    return dict(zip(("length", "begin", "sequence", "offset"), np.array(rows, np.int64).reshape(-1, 4).T, strict=True))


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; ``length`` is 1 to ``capacity``.  The pieces of a sequence leave no gap.

    Pieces are stored with a number each.  Only numbers and lengths are sorted and placed; all else joins them once.
    """
    stored = saved(pieces.withColumn("piece_number", F.monotonically_increasing_id()), "pieces", compression="zstd")
    narrow = stored.select("piece_number", "length")
    counts = np.zeros(capacity + 1, np.int64)
    for row in narrow.groupBy("length").agg(F.count("*").alias("n")).collect():  # one row for each length up to the capacity
        counts[row["length"]] = row["n"]
    parts = int(-(-counts.max() // RANK_ROWS)) or 1
    split = narrow.withColumn("part", F.pmod(F.xxhash64("piece_number"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    held = split.groupBy("length", "part").agg(F.count("*").alias("n"))
    begins = held.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    rank = F.row_number().over(Window.partitionBy("length", "part").orderBy("piece_number")) - 1 + F.col("before")
    ranked = split.join(begins, ["length", "part"]).select("piece_number", "length", rank.alias("rank"))

    slots = pack(counts)
    wide = np.int64(1) << 50  # more pieces than any length has
    keys = slots["length"] * wide + slots["begin"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            slot = np.searchsorted(keys, length * wide + rank, side="right") - 1
            sequence = slots["sequence"][slot] + rank - slots["begin"][slot]
            yield pa.RecordBatch.from_arrays([batch.column("piece_number"), pa.array(sequence), pa.array(slots["offset"][slot])], ["piece_number", "sequence_id", "offset"])

    placed = ranked.mapInArrow(run, "piece_number long, sequence_id long, offset long")
    return stored.join(placed, "piece_number").drop("piece_number")


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = 2048, keep_ids: bool = False) -> DataFrame:
    """Cut ``doc_id, text`` into pieces of at most ``capacity`` tokens and place them in as few sequences as possible.

    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.  Repeated rows are packed each.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    if not keep_ids:
        return place_pieces(token_pieces(docs, definition, capacity), capacity)
    # Ids are most of what is stored and shuffled; those of all but the largest vocabularies fit into two bytes.
    small = tokenizer(definition).largest_id() < 1 << 16
    packed = place_pieces(token_pieces(docs, definition, capacity, ids_type="smallint" if small else "int"), capacity)
    return packed.withColumn("ids", F.transform("ids", lambda x: x.cast("int").bitwiseAND(0xFFFF))) if small else packed


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))
