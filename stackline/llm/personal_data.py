"""Personal data in text: exact formats, and further spans found by weak supervision.

E-mail addresses, IP addresses, card numbers and phone numbers have formats that decide alone.  Other strings that
may identify or give access to somebody (keys, passwords, account and identity numbers) have none.  For these, several
simple labelers vote on every token with a digit, every account number in groups and every token given for a cue word
(``password=...``): its shape, words before it from a gazetteer, its surroundings, its
mix of characters and its length.  No vote is trusted as such.  Expectation-maximisation over the counts of all vote
patterns in the corpus estimates how reliable each labeler is, and a logistic classifier learns from the resulting
probabilities.  Bank account numbers with right check digits need no vote.  The number of patterns is fixed by the labelers, so the driver sees a small table at any corpus size.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackline.llm.word_arrays import slices
from stackline.sources.tables import read_table

Span = tuple[str, int, int]

KINDS = ("email", "ip", "card", "phone")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A match can only begin at the first digit of a run, which keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

_CANDIDATE = re.compile(r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+(?:-[A-Za-z0-9]++)*+")
# An international bank account number as it is printed, in groups of four.
_GROUPED = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,4})?(?![A-Za-z0-9])")
_GIVEN = re.compile(r"[=:][ \"']*+([^\s\"'<>,;]++)")
#: Least characters of a candidate.
SHORTEST = 7
#: Least probability of a span that the model adds: where the labelers say little, text stays as it is.
LEAST_CHANCE = 0.8
_SHAPES = re.compile(
    r"AKIA[0-9A-Z]{16}"  # cloud access key id
    r"|[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64}"  # digests and tokens in hexadecimal
    r"|[0-9]{3}-[0-9]{2}-[0-9]{4}"  # social security number
    r"|[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}"  # international bank account number
)
_ACCOUNT = re.compile(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}")
#: Words that announce such a string, and words that announce a harmless one.
_CUES = frozenset("password passwd pwd passcode pin secret token key apikey credential login account iban ssn passport licence license id tel phone mobile".split())
#: Cue words after which a string without a digit is one too.  ``License: Creative Commons`` gives nothing away.
_ACCESS = frozenset("password passwd pwd passcode secret token apikey credential".split())
_HARMLESS = frozenset("version release page figure table chapter section isbn issn order part model item line year no commit build".split())
_WORD_BEFORE = re.compile(r"([A-Za-z]+)[^A-Za-z]*$")


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        done = found.end() if found else at + 1
        if found:
            yield "email", start, done
        at = text.find("@", done)


def _luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def exact_spans(text: str) -> list[Span]:
    """Spans of the four fixed formats by kind, then start: leftmost, not overlapping within a kind."""
    spans = list(_emails(text))
    if _DIGIT.search(text):
        spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 16:
                digits = m[0].replace(" ", "").replace("-", "")
                if 16 <= len(digits) <= 19 and _luhn(digits):
                    spans.append(("card", *m.span()))
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_DIGIT.findall(m[0])) <= 15]
    return spans


def _is_account(token: str) -> bool:
    """Whether ``token`` is a bank account number, in groups or not, whose check digits are right."""
    number = token.replace(" ", "")
    return bool(_ACCOUNT.fullmatch(number)) and int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1


def _account_end(text: str, a: int, b: int) -> int:
    """Where the account number from ``a`` ends: the last group up to ``b`` with which its check digits are right, else ``b``."""
    end = b
    while end - a > SHORTEST:
        if _is_account(text[a:end]):
            return end
        end = text.rfind(" ", a, end)
    return b


def _word_before(before: str) -> str:
    word = _WORD_BEFORE.search(before)
    return word[1].lower() if word else ""


def _places(text: str, taken: list[Span]) -> list[tuple[int, int]]:
    """Where the candidates stand, in order; only account numbers in groups may hold a span of ``taken``."""
    given = []
    for m in _GIVEN.finditer(text):
        token = m[1].rstrip(".)")
        if len(token) >= SHORTEST and not _DIGIT.search(token) and _word_before(text[max(0, m.start() - 24) : m.start()]) in _ACCESS:
            given.append((m.start(1), m.start(1) + len(token)))
    if not given and not _DIGIT.search(text):
        return []
    found = sorted(given + [m.span() for m in _CANDIDATE.finditer(text) if m.end() - m.start() >= SHORTEST])
    held = sorted((a, b) for _, a, b in taken)
    free, k = [], 0
    for a, b in found:
        while k < len(held) and held[k][1] <= a:
            k += 1
        if not any(x < b and y > a for x, y in held[k : k + len(KINDS)]):
            free.append((a, b))
    grouped = [(m.start(), _account_end(text, *m.span())) for m in _GROUPED.finditer(text)]
    return sorted(free + [(a, b) for a, b in grouped if _SHAPES.fullmatch(text[a:b].replace(" ", ""))])


def candidates(text: str, taken: list[Span]) -> Iterator[tuple[Span, tuple[int, ...]]]:
    """Strings that may be personal, with the labelers' votes: 1 personal, 0 no opinion, -1 harmless."""
    for a, b in _places(text, taken):
        token, before = text[a:b].replace(" ", ""), text[max(0, a - 24) : a]
        word = _word_before(before)
        near = before.rstrip(" \"'")[-1:]
        letters = sum(map(str.isalpha, token))
        switches = sum(x.isalpha() != y.isalpha() for x, y in zip(token, token[1:], strict=False))
        votes = (
            1 if _SHAPES.fullmatch(token) else 0,
            1 if word in _CUES else -1 if word in _HARMLESS else 0,
            1 if near in ("=", ":") and near else -1 if near in ("/", "#", ".") and near else 0,
            1 if switches >= 4 else -1 if switches <= 1 and _DIGIT.search(token) else 0,
            1 if len(token) >= 16 else -1 if len(token) < 10 else 0,
        )
        yield ("secret" if letters else "number", a, b), votes


@dataclass(frozen=True)
class SpanModel:
    """Reliability of each labeler (chance of each vote, by class), and the classifier trained on them."""

    prior: float
    chances: np.ndarray  # labeler, class, vote
    weights: np.ndarray

    def probability(self, votes: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-_features(votes) @ self.weights))


def _features(votes: np.ndarray) -> np.ndarray:
    return np.concatenate([np.ones((len(votes), 1)), votes == 1, votes == -1], axis=1)


def fit_votes(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> SpanModel:
    """Estimate the labelers from counted vote patterns, and train the span classifier on the result.

    Each labeler starts as somewhat better than chance, worth a few hundred observations, so that
    a corpus with few or no candidates still gives a usable model.
    """
    n = votes.shape[1] if votes.ndim == 2 else 5
    votes = votes.reshape(-1, n)
    belief = np.tile(np.array([[0.35, 0.55, 0.10], [0.05, 0.45, 0.50]]), (n, 1, 1)) * 200  # class, then votes -1, 0, 1
    chances, prior = belief / belief.sum(axis=2, keepdims=True), 0.5
    cast = np.stack([votes == v for v in (-1, 0, 1)], axis=2).astype(float)
    posterior = np.full(len(votes), 0.5)
    for _ in range(rounds):
        scores = np.einsum("plv,lcv->pc", cast, np.log(chances)) + np.log([1 - prior, prior])
        posterior = 1 / (1 + np.exp(np.clip(scores[:, 0] - scores[:, 1], -500, 500)))
        share = np.stack([1 - posterior, posterior], axis=1) * counts[:, None]
        chances = np.einsum("plv,pc->lcv", cast, share) + belief
        chances /= chances.sum(axis=2, keepdims=True)
        prior = (share[:, 1].sum() + 10) / (counts.sum() + 20)
    x = _features(np.concatenate([votes, *(np.full((1, n), v) for v in (-1, 1))]))
    y, weight = np.concatenate([posterior, [0.0, 1.0]]), np.concatenate([counts, [10, 10]]).astype(float)
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (y - p)) - w
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + np.eye(len(w))
        w = w + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return SpanModel(prior, chances, w)


def learn_spans(docs: DataFrame, text_col: str = "text") -> SpanModel:
    """Count the vote patterns of all candidates in ``docs`` and fit the model on them."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for part in slices(batch, "text"):
                for text in part.column("text").to_pylist():
                    if text:
                        seen.update(votes for _, votes in candidates(text, exact_spans(text)))
        if seen:
            yield pa.RecordBatch.from_pydict({"votes": list(map(list, seen)), "n": list(seen.values())}, schema)

    schema = pa.schema([("votes", pa.list_(pa.int64())), ("n", pa.int64())])
    rows = docs.select(docs[text_col].alias("text")).mapInArrow(count, "votes array<long>, n long").groupBy("votes").agg(F.sum("n").alias("n")).orderBy("votes").collect()
    return fit_votes(np.array([r["votes"] for r in rows]), np.array([r["n"] for r in rows], dtype=float))


def all_spans(text: str, model: SpanModel) -> tuple[list[Span], list[Span]]:
    """Spans of the fixed formats, and those that the model adds."""
    exact = exact_spans(text)
    found = list(candidates(text, exact))
    if not found:
        return exact, []
    likely = model.probability(np.array([v for _, v in found])) >= LEAST_CHANCE
    return exact, sorted(s for (s, _), yes in zip(found, likely, strict=True) if yes or _is_account(text[s[1] : s[2]]))


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def personal_spans(docs: DataFrame, model: SpanModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, counts by kind, a digest of the exact spans and all spans as ``kind:start:end`` in code points.

    One row for each row of ``docs``; null and empty texts have no spans.  Other columns are not read.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    names = [id_col, *(f"n_{k}" for k in KINDS), "base_sha256", "spans"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for text in part.column("text").to_pylist():
                    exact, more = all_spans(text or "", model)
                    n = Counter(k for k, _, _ in exact)
                    rows.append((*(n[k] for k in KINDS), hashlib.sha256(_joined(exact).encode()).hexdigest(), _joined(exact + more)))
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, zip(*rows, strict=True))], names)

    return docs.select(docs[id_col], docs[text_col].alias("text")).mapInArrow(
        run, f"`{id_col}` {kind}, {', '.join(f'n_{k} long' for k in KINDS)}, base_sha256 string, spans string"
    )


def redact(docs: DataFrame, model: SpanModel, text_col: str = "text") -> DataFrame:
    """``docs`` with every span in ``text_col`` replaced by its kind in angle brackets; nothing else changes."""

    def clean(text: str | None) -> str | None:
        exact, more = all_spans(text, model) if text else ([], [])
        if not exact and not more:
            return text
        out, done = [], 0
        for kind, a, b in sorted(exact + more, key=lambda s: (s[1], -s[2])):
            if b > done:  # spans of two kinds can overlap: what is left of the later one goes with the first
                out += [text[done : max(a, done)], f"<{kind}>" if a >= done else ""]
                done = b
        return "".join([*out, text[done:]])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                k = part.schema.get_field_index(text_col)
                yield part.set_column(k, part.schema.field(k), pa.array(map(clean, part.column(k).to_pylist()), part.schema.field(k).type))

    return docs.mapInArrow(run, docs.schema)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    docs = read_table(spark, folder, "documents")
    return personal_spans(docs, learn_spans(docs))
