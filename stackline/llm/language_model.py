"""A language model that scores every text: hashed maximum entropy over classes and words.

Words are leaves of a binary tree: a word's class, then its hash, say which way to turn.  The class comes from the last
letters, so unseen words have one too.  The chance of a word is that of all turns to its leaf, times that of the word
among those of the leaf: each counts as often as it stands in the training texts, plus one, and unseen ones share one
place.

Every turn is a maximum-entropy choice over hashed features of the words before: the last one, the one before that
(skip), and both (n-gram).  They shift what is known without them.  For turns between classes that is a softmax over
n-gram and skip features of the classes before; for turns within a class, how often its words stand in the training texts.

One pass over the texts counts words and class triples by block of texts.  Gradient steps then run over the blocks'
triple counts, and over the training texts for the words, on all executors and meet as one sum.  The vocabulary grows with
the corpus, so no task ever holds all of it: each block of texts is scored with the counts of just the words that it uses.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stackline.llm.saved import saved
from stackline.llm.word_arrays import Words, mix, slices
from stackline.sources.tables import read_table

CLASSES = 64
#: The class, and the only word, of the end of a text.
END = CLASSES - 1
_END_WORD = np.uint64(0x5E7D_0F7E_37A1_1E4D)
#: Word endings, hashed, before they are grouped into classes.
ENDINGS = 1 << 10
BUCKETS = 1 << 11
STEPS = 10
#: Turns from the root of the word tree to a class, and from there to a leaf.
CLASS_TURNS, WORD_TURNS = 6, 6
TURNS = CLASS_TURNS + WORD_TURNS
#: Hashed weights of the words before, at each turn: 2 to this power.
WEIGHT_BITS = 17
WORD_STEPS = 2
#: Bytes of text for each task of a step over the training texts, whose sums are as large as all weights.
STEP_BYTES = 128 << 20
#: Bytes of text that are scored together.
BLOCK_BYTES = 8 << 20
#: Bytes of text whose words are held as arrays at once; those arrays take some fifty times as much.
SLICE_BYTES = 1 << 20
#: A gradient travels in so many parts, each summed by another task.
PARTS = 8


def _endings(words: Words) -> np.ndarray:
    """The number of each word's last three letters."""
    ending, size = np.zeros(len(words.starts), np.uint64), words.ends - words.starts
    for k in (1, 2, 3):
        letter = words.raw[np.maximum(words.ends - k, 0)]
        letter = np.where((letter >= 65) & (letter <= 90), letter + 32, letter)
        ending = ending * np.uint64(256) + np.where(size >= k, letter, 0).astype(np.uint64)
    return (mix(ending) % np.uint64(ENDINGS)).astype(np.int64)


def _tokens(texts: pa.Array, grouped: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words with an end after each text: hashes, classes, contexts (the two classes before), and each text's first token."""
    words = Words(texts)
    place = np.arange(len(words.starts)) + words.text_of_word()
    first = words.first[:-1] + np.arange(words.n_texts)
    hashes, classes = np.full(len(place) + words.n_texts, _END_WORD), np.full(len(place) + words.n_texts, END)
    hashes[place] = words.hashes()
    classes[place] = grouped[_endings(words)]
    one = np.concatenate([[END], classes[:-1]])
    two = np.concatenate([[END, END], classes[:-2]])[: len(classes)]
    two[first] = END
    return hashes, classes, two * CLASSES + one, first


def _features() -> np.ndarray:
    """For each context: the buckets of a constant, the class before, the one before that (skip), and both."""
    two, one = np.divmod(np.arange(CLASSES**2, dtype=np.uint64), np.uint64(CLASSES))
    kinds = (np.zeros_like(one), one + np.uint64(1_000), two + np.uint64(2_000), one + two * np.uint64(CLASSES) + np.uint64(10_000))
    return np.stack([mix(k + np.uint64(77)) % np.uint64(BUCKETS) for k in kinds], axis=1).astype(np.int64)


def class_chances(weights: np.ndarray) -> np.ndarray:
    """Natural logarithms of each class's chance after each context."""
    scores = weights[_features()].sum(axis=1)
    scores -= scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def _add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, blob in zip(batch.column("part").to_pylist(), batch.column("values"), strict=True):
            total[part] = total.get(part, 0.0) + np.frombuffer(blob.as_py())
    yield pa.RecordBatch.from_pydict({"part": pa.array(list(total), pa.int64()), "values": pa.array([v.tobytes() for v in total.values()], pa.binary())})


def _summed(rows: DataFrame, count: Callable[[Iterable[pa.RecordBatch]], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """The sum over all tasks (zeros without any) of the array that ``count`` makes of a task's rows; each part is added up by another task."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = np.split(count(batches).astype(np.float64).reshape(-1), PARTS)
        yield pa.RecordBatch.from_pydict({"part": np.arange(PARTS), "values": [p.tobytes() for p in parts]})

    kind = "part long, values binary"
    found = rows.mapInArrow(run, kind).repartition(PARTS, "part").mapInArrow(_add, kind).orderBy("part").collect()
    return np.concatenate([np.frombuffer(r["values"]) for r in found]).reshape(shape) if found else np.zeros(shape)


def group_endings(texts: DataFrame) -> np.ndarray:
    """The class of each ending, from how often each ending follows each other one in ``texts``."""

    def count(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        pairs = np.zeros(ENDINGS**2, np.int64)
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                words = Words(part.column("text"))
                ending, text = _endings(words), words.text_of_word()
                inner = text[1:] == text[:-1]
                pairs += np.bincount((ending[:-1] * ENDINGS + ending[1:])[inner], minlength=ENDINGS**2)
        return pairs

    pairs = _summed(texts.select("text"), count, (ENDINGS, ENDINGS))
    often = pairs.sum(axis=0) + pairs.sum(axis=1)
    # Neighbours before and after, each relative to how common they are.
    near = np.concatenate([pairs, pairs.T], axis=1) + 1e-3
    near /= near.sum(axis=1, keepdims=True)
    near = np.sqrt(near / near.mean(axis=0))
    left, scale, _ = np.linalg.svd((near - near.mean(axis=0)) * np.sqrt(often + 1)[:, None], full_matrices=False)
    points = (left * scale)[:, :12] / np.sqrt(often + 1)[:, None]
    centres = points[np.argsort(-often, kind="stable")[:END]]
    for _ in range(20):
        group = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        weight = np.bincount(group, weights=often + 1e-9, minlength=END)
        sums = np.stack([np.bincount(group, weights=(often + 1e-9) * x, minlength=END) for x in points.T], axis=1)
        centres = np.where(weight[:, None] > 0, sums / np.maximum(weight, 1e-12)[:, None], centres)
    return group


def _count_block(batches: Iterable[pa.RecordBatch], grouped: np.ndarray) -> Iterator[pa.RecordBatch]:
    """For each block of texts: its words with their training counts, and one row of training counts of class triples.

    The rows of a block follow each other.
    """

    def counted(block: int, parts: list, triples: np.ndarray) -> Iterator[pa.RecordBatch]:
        hashes, classes, n = (np.concatenate(x) for x in zip(*parts, strict=True))
        names, at, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        rows = len(names)
        total = np.bincount(inverse, weights=n).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"block": np.full(rows, block), "word": names.view(np.int64), "class": classes[at], "n": total, "triples": pa.nulls(rows, pa.binary())})
        yield pa.RecordBatch.from_pydict({"block": [block], "word": pa.nulls(1, pa.int64()), "class": pa.nulls(1, pa.int64()), "n": pa.nulls(1, pa.int64()), "triples": [triples.tobytes()]})

    block, parts, triples = None, [], None
    for batch in batches:
        own = batch.column("block").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(own)) + 1), len(own)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if a == b:
                continue
            if own[a] != block:
                if parts:
                    yield from counted(block, parts, triples)
                block, parts, triples = int(own[a]), [], np.zeros(CLASSES**3, np.int32)
            for part in slices(batch.slice(a, b - a), "text", SLICE_BYTES):
                hashes, classes, contexts, first = _tokens(part.column("text"), grouped)
                sizes = np.diff(np.append(first, len(hashes)))
                trained = np.repeat(part.column("train").to_numpy(zero_copy_only=False).astype(bool), sizes)
                triples += np.bincount((contexts * CLASSES + classes)[trained], minlength=CLASSES**3).astype(np.int32)
                names, at, inverse = np.unique(hashes, return_index=True, return_inverse=True)
                parts.append((names, classes[at], np.bincount(inverse, weights=trained)))
    if parts:
        yield from counted(block, parts, triples)


def leaves(hashes: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The leaf of each word: its class, then the first bits of its hash."""
    return (classes << WORD_TURNS) | (hashes >> np.uint64(64 - WORD_TURNS)).astype(np.int64)


def turn_odds(chances: np.ndarray, mass: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of turning right without the words before: by class context and node from the classes' ``chances``, and by node from each leaf's ``mass``."""
    between, within = np.zeros((CLASSES**2, CLASSES), np.float32), np.zeros(1 << TURNS, np.float32)
    for depth in range(TURNS):
        nodes = slice(1 << depth, 2 << depth)
        if depth < CLASS_TURNS:
            halves = np.log(np.exp(chances).reshape(CLASSES**2, 1 << depth, 2, -1).sum(axis=3) + 1e-30)
            between[:, nodes] = halves[:, :, 1] - halves[:, :, 0]
        else:
            halves = np.log(mass.reshape(1 << depth, 2, -1).sum(axis=2))
            within[nodes] = halves[:, 1] - halves[:, 0]
    return between, within


_NODES = (mix(np.arange(1 << TURNS, dtype=np.uint64) + np.uint64(1_000_003)) >> np.uint64(64 - WEIGHT_BITS)).view(np.int64)


def _turns(tokens: tuple[np.ndarray, ...], odds: tuple[np.ndarray, np.ndarray], weights: np.ndarray) -> Iterator[tuple[list[np.ndarray], np.ndarray, np.ndarray]]:
    """For each turn on the way to the tokens' leaves: the places of its three weights, whether it goes right, and the log odds of that."""
    hashes, classes, contexts, first = tokens
    one = np.concatenate([[_END_WORD], hashes[:-1]])
    two = np.concatenate([[_END_WORD, _END_WORD], hashes[:-2]])[: len(hashes)]
    two[first] = _END_WORD
    before = [(mix(x) >> np.uint64(64 - WEIGHT_BITS)).view(np.int64) for x in (one, two * np.uint64(3), one * np.uint64(5) + two * np.uint64(7))]
    leaf, (between, within), trained = leaves(hashes, classes), odds, weights.any()
    contexts = contexts * CLASSES
    for depth in range(TURNS):
        node = (leaf >> (TURNS - depth)) | (1 << depth)
        spread = _NODES.take(node)
        places = [x ^ spread for x in before]
        score = between.reshape(-1).take(contexts + node) if depth < CLASS_TURNS else within.take(node)
        if trained:
            for p in places:
                score += weights[depth].take(p)
        yield places, (leaf >> (TURNS - 1 - depth)) & 1, score


def leaf_chances(tokens: tuple[np.ndarray, ...], odds: tuple[np.ndarray, np.ndarray], weights: np.ndarray) -> np.ndarray:
    """The natural logarithm of each token's chance to fall on its leaf."""
    total = np.zeros(len(tokens[0]))
    for _, right, score in _turns(tokens, odds, weights):
        total -= np.log1p(np.exp(np.where(right, -score, score)))
    return total


def word_slope(tokens: tuple[np.ndarray, ...], odds: tuple[np.ndarray, np.ndarray], weights: np.ndarray, curved: bool) -> np.ndarray:
    """Slope, and if ``curved`` also curvature, of the tokens' log likelihood in each weight of the words before."""
    out = np.zeros((1 + curved, *weights.shape))
    for depth, (places, right, score) in enumerate(_turns(tokens, odds, weights)):
        chance = 1 / (1 + np.exp(-score))
        for total, x in zip(out[:, depth], (right - chance, chance * (1 - chance)), strict=False):
            for p in places:
                total += np.bincount(p, x, len(total))
    return out


def train_words(texts: DataFrame, size: int, grouped: np.ndarray, odds: tuple[np.ndarray, np.ndarray], steps: int = WORD_STEPS) -> np.ndarray:
    """Weights of the words before at every turn, after so many gradient steps, scaled by the first one's curvature, over all ``texts``, which have ``size`` bytes."""
    tasks = max(texts.sparkSession.sparkContext.defaultParallelism, -(-size // STEP_BYTES))
    texts, weights = texts.select("text").coalesce(tasks), np.zeros((TURNS, 1 << WEIGHT_BITS), np.float32)

    def slope(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        out = np.zeros((1 + curved, *weights.shape))
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                out += word_slope(_tokens(part.column("text"), grouped), odds, weights, curved)
        return out

    for step in range(steps):
        curved = step == 0
        gradient, *found = _summed(texts, slope, (1 + curved, *weights.shape))
        curvature = found[0] if curved else curvature
        weights = (weights + np.clip((gradient - 0.1 * weights) / (curvature + 1.0), -4, 4) / 3).astype(np.float32)
    return weights


def _gradient(triples: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Slope and curvature of the training texts' log likelihood in each weight, summed over all blocks."""

    def slope(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(CLASSES**3, np.int64)
        for batch in batches:
            for blob in batch.column("triples"):
                counts += np.frombuffer(blob.as_py(), np.int32)
        counts = counts.reshape(-1, CLASSES)
        chance, total = np.exp(class_chances(weights)), counts.sum(axis=1, keepdims=True)
        out = np.zeros((2, BUCKETS, CLASSES))
        for column in _features().T:
            np.add.at(out[0], column, counts - total * chance)
            np.add.at(out[1], column, total * chance * (1 - chance))
        return out

    return _summed(triples, slope, (2, BUCKETS, CLASSES))


def train_classes(triples: DataFrame, steps: int = STEPS) -> np.ndarray:
    """Maximum-entropy weights after so many gradient steps, each scaled by its curvature and the features that share it."""
    weights = np.zeros((BUCKETS, CLASSES))
    shared = _features().shape[1]
    for _ in range(steps):
        slope, curvature = _gradient(triples, weights)
        weights = weights + np.clip((slope - 0.1 * weights) / (curvature + 1.0), -4, 4) / shared
    return weights


def score_texts(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_tokens, n_known, train_tokens, base_score, score`` for each row, learned from the rows where ``train`` holds.

    Words are split at ASCII white space with A-Z in lower case, and every text has an end; a null text has only that.
    ``base_score`` is the log10 probability by word counts alone, ``score`` that of the model.
    """
    texts = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-text_bytes // BLOCK_BYTES) or 1
    placed = texts.withColumn("block", F.pmod(F.xxhash64("id", F.length("text")), F.lit(blocks)))
    grouped = group_endings(texts.where("train"))
    blocked = placed.select("block", "text", "train").repartition("block").sortWithinPartitions("block")
    counted = saved(blocked.mapInArrow(lambda batches: _count_block(batches, grouped), "block long, word long, class long, n long, triples binary"), "block_words")

    chances = class_chances(train_classes(counted.where("word is null").select("triples")))
    words = counted.where("word is not null").groupBy("word", "class").agg(F.sum("n").alias("n"), F.collect_list("block").alias("blocks"))
    words = saved(words.where("n > 0"), "vocabulary")
    size, seen = np.zeros(1 << TURNS), np.zeros(1 << TURNS)
    leaf = F.shiftleft("class", WORD_TURNS) + F.shiftrightunsigned("word", 64 - WORD_TURNS)
    for row in words.groupBy(leaf.alias("leaf")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        size[row["leaf"]], seen[row["leaf"]] = row["n"], row["words"]
    odds = turn_odds(chances, size + seen + 1)
    weights = train_words(texts.where("train"), text_bytes, grouped, odds)
    used = words.select(F.explode("blocks").alias("block"), "word", "n")
    total, base = int(size.sum()), np.log10(size.sum() + seen.sum() + 1)
    within = np.log10(size + seen + 1)

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        names, n = known.column("word").to_numpy().view(np.uint64), known.column("n").to_numpy()
        order = np.argsort(names)
        names, n = np.append(names[order], np.uint64(2**64 - 1)), np.append(n[order], 0)
        out = []
        for batch in texts.to_batches():
            for part in slices(batch, "text", SLICE_BYTES):
                tokens = hashes, classes, _, first = _tokens(part.column("text"), grouped)
                at = np.searchsorted(names, hashes)
                count = np.where(names[at] == hashes, n[at], 0)
                word = np.log10(count + 1.0)
                sums = [np.add.reduceat(x, first) for x in (np.ones(len(word), np.int64), (count > 0).astype(np.int64), word - base, word - within[leaves(hashes, classes)] + leaf_chances(tokens, odds, weights) / np.log(10))]
                out.append(pa.table([part.column("id"), sums[0], sums[1], np.full(len(first), total), sums[2], sums[3]], names=fields))
        return pa.concat_tables(out)

    kind = texts.schema["id"].dataType.simpleString()
    fields = [id_col, "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    schema = f"`{id_col}` {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    # A block without a known word still has its texts; one without texts does not arise.
    return placed.select("block", "id", "text").groupBy("block").cogroup(used.groupBy("block")).applyInArrow(score, schema)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document, learned from six sevenths of them; the rest is marked as held out."""
    docs = read_table(spark, folder, "documents")
    held_out = lambda c: F.crc32(c.cast("string").cast("binary")) % 7 == 2
    scores = score_texts(docs, ~held_out(docs["doc_id"]))
    return scores.select("doc_id", held_out(scores["doc_id"]).alias("held_out"), *scores.columns[1:])
