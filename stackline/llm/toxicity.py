"""Toxic language by a weighted finite-state grammar over clauses.

An insulting word alone says little: it may be denied, quoted or aimed at nobody.  Small transducers each read a clause
as a row of word classes and change it: intent and a violent verb become a threat, a target close by makes an insult
count more, negation and reported speech make it count less.  They are composed into one machine, which reads each
clause once and gives it a score.

The insults and their weights are learned from labelled texts: words, and stems with many endings, that stand in toxic
texts in far more different surroundings than in others.  Counting surroundings rather than texts keeps copies of one
text from making its ordinary words look toxic.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stackline.llm.word_arrays import WORD_CHARS, HashSet, Words, mix, slices, word_hash
from stackline.sources.tables import read_table

OTHER, INSULT, VIOLENCE, INTENT, TARGET, NEGATION, REPORT, THREAT = range(8)
#: Words of the closed classes, in English, German, French and Spanish.
CLASSES = {
    VIOLENCE: "kill hurt destroy beat burn stab shoot töten schlagen umbringen tuer frapper matar golpear",
    INTENT: "will gonna shall must going werde werden vais allons voy vamos",
    TARGET: "you your youre u he she they them dich du dir ihr euch tu toi vous te ti usted ustedes",
    NEGATION: "not no never isnt arent dont without nicht kein keine nie pas jamais sin nunca",
    REPORT: "said says called wrote quoted reported sagte nannte schrieb dit appelé écrit dijo llamó escribió",
}
#: Verbs that "n't" denies, as they stand before it.
DENIED = "is are was were do does did wo would should could ca has have had ai must".split()
#: Weight of a threat, on the scale of an insult's log odds.
THREAT_WEIGHT = 5.0
_SPLIT = np.isin(np.arange(256), np.frombuffer(b".!?;\n", np.uint8))
PREFIXES = (4, 5, 6, 7, 8)


@dataclass(frozen=True)
class Transducer:
    """Arcs from (state, class read) to (state, class written, factor); a missing arc copies and goes to state 0."""

    states: int
    arcs: dict[tuple[int, int], tuple[int, int, float]]

    def step(self, state: int, read: int) -> tuple[int, int, float]:
        return self.arcs.get((state, read), (0, read, 1.0))

    def then(self, after: Transducer) -> Transducer:
        """One machine that does what ``self`` does and passes each result to ``after``."""
        arcs = {}
        for a in range(self.states):
            for b in range(after.states):
                for read in range(8):
                    a_next, passed, x = self.step(a, read)
                    b_next, written, y = after.step(b, passed)
                    arcs[a * after.states + b, read] = a_next * after.states + b_next, written, x * y
        return Transducer(self.states * after.states, arcs)


def _within(words: int, opening: int, affected: int, written: int, factor: float) -> Transducer:
    """After ``opening``, the next few words of class ``affected`` are written as ``written`` and weigh ``factor``."""
    arcs = {(s, opening): (words, opening, 1.0) for s in range(words + 1)}
    for s in range(1, words + 1):
        arcs |= {(s, c): (s - 1, c, 1.0) for c in range(8) if c not in (opening, affected)}
        arcs[s, affected] = s - 1, written, factor
    return Transducer(words + 1, arcs)


def grammar() -> Transducer:
    threat = _within(3, INTENT, VIOLENCE, THREAT, 1.0)
    aimed = _within(4, TARGET, INSULT, INSULT, 1.25)
    denied = _within(3, NEGATION, INSULT, INSULT, 0.25)
    unthreatened = _within(3, NEGATION, THREAT, OTHER, 0.0)
    # Reported speech holds to the end of the clause.
    reported = Transducer(2, {(0, REPORT): (1, REPORT, 1.0)} | {(1, c): (1, c, 0.5 if c in (INSULT, THREAT) else 1.0) for c in range(8)})
    return threat.then(aimed).then(denied).then(unthreatened).then(reported)


@dataclass
class ToxicityModel:
    words: dict[int, float]
    stems: dict[int, dict[int, float]]  # by length of the stem in bytes
    scale: tuple[float, float] = (-3.0, 1.0)
    machine: Transducer = field(default_factory=grammar)

    def __post_init__(self) -> None:
        self.closed = {word_hash(w): c for c, listed in CLASSES.items() for w in listed.split()}
        # A straight apostrophe parts "isn" from "t"; the typographic one is part of the word.
        self.closed |= {word_hash(f"{w}n\u2019t"): NEGATION for w in DENIED}
        self.contracted = {(word_hash(f"{w}n"), word_hash("t")) for w in DENIED}
        violent = [h for h, c in self.closed.items() if c == VIOLENCE]
        self.seeds = HashSet([*self.words, *violent])
        self.stem_seeds = {n: HashSet(list(s)) for n, s in self.stems.items() if s}

    def clause_scores(self, texts: pa.Array) -> np.ndarray:
        """The summed scores of each text's clauses."""
        words = Words(texts, WORD_CHARS)
        hashes, text = words.hashes(), words.text_of_word()
        weight: dict[int, float] = {i: self.words.get(int(hashes[i]), 0.0) for i in self.seeds.places(hashes).tolist()}
        for length, seeds in self.stem_seeds.items():
            stems = words.prefix_hashes(length)
            for i in seeds.places(stems).tolist():
                weight[i] = max(weight.get(i, 0.0), self.stems[length][int(stems[i])])
        out = np.zeros(words.n_texts)
        if not weight:
            return out
        breaks = np.flatnonzero(_SPLIT[words.raw])
        done = -1
        for i in sorted(weight):
            if i < done:
                continue
            k = np.searchsorted(breaks, words.starts[i])
            first = max(np.searchsorted(words.starts, breaks[k - 1]) if k else 0, words.first[text[i]])
            done = min(np.searchsorted(words.starts, breaks[k]) if k < len(breaks) else len(hashes), words.first[text[i] + 1])
            out[text[i]] += self._read(range(first, done), hashes[first:done].tolist(), weight)
        return out

    def _read(self, places: range, hashes: list[int], weight: dict[int, float]) -> float:
        state, score, before = 0, 0.0, 0
        for i, h in zip(places, hashes, strict=True):
            read = INSULT if weight.get(i, 0.0) > 0 else NEGATION if (before, h) in self.contracted else self.closed.get(h, OTHER)
            before = h
            state, written, factor = self.machine.step(state, read)
            if written == INSULT:
                score += weight.get(i, 0.0) * factor
            elif written == THREAT:
                score += THREAT_WEIGHT * factor
        return score

    def probability(self, scores: np.ndarray) -> np.ndarray:
        a, b = self.scale
        return 1 / (1 + np.exp(-(a + b * np.log1p(scores))))


def _contexts(groups: np.ndarray, before: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each group of words: in how many different surroundings it stands in toxic and in other texts."""
    keyed = groups ^ mix(before + np.uint64(1))
    out = []
    names, index = np.unique(groups, return_inverse=True)
    for side in (toxic, ~toxic):
        _, one = np.unique(keyed[side], return_index=True)
        out.append(np.bincount(index[side][one], minlength=len(names)))
    return names, *out


def fit_toxicity(texts: pa.Array, toxic: np.ndarray, least: int = 5, odds: float = 3.0) -> ToxicityModel:
    """Learn insults that stand in at least ``least`` surroundings, with log odds of at least ``odds``, and the scale."""
    if not toxic.any() or toxic.all():
        return ToxicityModel({}, {})
    # A few megabytes at a time: of the texts, only the hashes of words and stems are held together.
    parts, rows = [], 0
    runs = [part.column("text") for part in slices(pa.record_batch([texts], ["text"]), "text")]
    for run in runs:
        words = Words(run, WORD_CHARS)
        parts.append((words.hashes(), words.text_of_word() + rows, *(words.prefix_hashes(n) for n in PREFIXES)))
        rows += words.n_texts
    hashes, text, *prefixes = (np.concatenate(x) for x in zip(*parts, strict=True))
    del parts
    before = np.concatenate([[np.uint64(0)], hashes[:-1]])
    in_toxic = toxic[text]
    names, a, b = _contexts(hashes, before, in_toxic)
    share = max(1, a.sum()) / max(1, b.sum())
    chosen = lambda a, b: (a >= least) & (np.log((a + 0.5) / (b + 0.5) / share) >= odds)
    value = lambda a, b: np.minimum(np.log((a + 0.5) / (b + 0.5) / share), 8.0)
    good = chosen(a, b)
    found = dict(zip(names[good].tolist(), value(a, b)[good].tolist(), strict=True))

    stems: dict[int, dict[int, float]] = {}
    taken = np.zeros(len(hashes), bool)
    for length, stem in zip(PREFIXES, prefixes, strict=True):
        free = (stem != 0) & ~taken
        if not free.any():
            break
        names, a, b = _contexts(stem[free], before[free], in_toxic[free])
        # A stem has several endings; a single word does not make its beginning an insult.
        forms = np.unique(np.stack([stem[free & in_toxic], hashes[free & in_toxic]], axis=1), axis=0)[:, 0]
        endings = np.searchsorted(forms, names, side="right") - np.searchsorted(forms, names)
        good = chosen(a, b) & (endings >= least)
        stems[length] = dict(zip(names[good].tolist(), value(a, b)[good].tolist(), strict=True))
        if good.any():
            taken[HashSet(names[good]).places(stem)] = True
    model = ToxicityModel(found, stems)

    x = np.log1p(np.concatenate([model.clause_scores(run) for run in runs]))
    x, y, w = np.stack([np.ones(len(x)), x], axis=1), toxic.astype(float), np.array([-3.0, 1.0])
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
        w = w + np.clip(np.linalg.solve(curve, x.T @ (y - p) - 0.1 * w), -1, 1)
    return ToxicityModel(found, stems, (float(w[0]), float(w[1])))


def learn_toxicity(docs: DataFrame, labels: DataFrame, most_texts: int = 2_500, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit the model on at most ``most_texts`` toxic and as many other labelled texts, chosen by a hash of their id."""
    rated = labels.select(labels[id_col].alias("id"), labels[label_col].alias("toxic")).where("toxic in (0, 1)")
    chosen = [rated.where(F.col("toxic") == k).orderBy(F.xxhash64("id"), "id").limit(most_texts) for k in (0, 1)]
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).where("text is not null")
    table = texts.join(F.broadcast(chosen[0].union(chosen[1])), "id").select("text", "toxic").toArrow().combine_chunks()
    column = table.column("text").combine_chunks()
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return fit_toxicity(column, table.column("toxic").to_numpy() == 1)


def toxicity_scores(docs: DataFrame, model: ToxicityModel, *keep: Column, text_col: str = "text") -> DataFrame:
    """Columns ``keep``, then ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) for each row; null counts as empty."""
    chosen = docs.select(*keep, docs[text_col].alias("text"))
    names = [*chosen.columns[:-1], "score", "predicted"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                score = model.probability(model.clause_scores(part.column("text")))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(score), pa.array((score >= 0.5).astype(np.int32))], names)

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in chosen.schema.fields[:-1])
    return chosen.mapInArrow(run, fields + "score double, predicted int")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels; the rest is marked as held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = lambda c: F.crc32(c.cast("string").cast("binary")) % 5 == 0
    model = learn_toxicity(docs, labels.where(~held_out(labels["doc_id"])))
    return toxicity_scores(docs, model, docs["doc_id"], held_out(docs["doc_id"]).alias("held_out"))
