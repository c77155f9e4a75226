"""Words of many texts at once, as flat numpy arrays over Arrow string buffers.

The operators of this package read every word of every text.  Doing so one
Python string at a time costs more than all the rest, so a batch of texts is
kept as one byte array with word boundaries and 64-bit word hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTES = np.arange(256)
#: Bytes of words split at ASCII white space.
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
_LETTER = ((_BYTES >= 0x41) & (_BYTES <= 0x5A)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
#: Bytes of words made of ASCII letters and digits and all non-ASCII characters.
WORD_CHARS = _LETTER | ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | (_BYTES >= 0x80)
_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES)

_CODES = np.random.default_rng(20_240_229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of MurmurHash3)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts have about ``most_bytes``, so that memory stays bounded."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    run = np.cumsum(sizes, dtype=np.int64) // most_bytes
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1), batch.num_rows]
    for a, b in zip(cuts, cuts[1:], strict=False):
        if b > a:
            yield batch.slice(a, b - a)


def _power(kind: str, base: int, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        table = np.full(max(n, 1 << 20), base, np.uint64)
        table[0] = 1
        _powers[kind] = np.cumprod(table, dtype=np.uint64)
    return _powers[kind][:n]


class Words:
    """The words of ``texts`` (null counts as empty): ``starts`` and ``ends`` in ``raw``, ``first`` word of each text."""

    def __init__(self, texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE, lower: bool = True):
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        _, offsets, data = texts.buffers()
        self.n_texts = len(texts)
        at = np.frombuffer(offsets, np.int64, self.n_texts + 1, 8 * texts.offset)
        self.raw = np.frombuffer(data or b"", np.uint8)[at[0] : at[-1]]
        self.text_at = at - at[0]
        self.lower = lower
        self.inside = word_bytes[self.raw]
        n = len(self.raw)
        before, after = np.zeros(n, bool), np.zeros(n, bool)
        before[1:], after[:-1] = self.inside[:-1], self.inside[1:]
        edges = self.text_at[:-1][np.diff(self.text_at) > 0]
        before[edges] = False
        after[edges[1:] - 1] = False
        self.starts = np.flatnonzero(self.inside & ~before)
        self.ends = np.flatnonzero(self.inside & ~after) + 1
        self.first = np.searchsorted(self.starts, self.text_at)
        self.counts = np.diff(self.first)
        self._total: np.ndarray | None = None

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.n_texts), self.counts)

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text have their flag set."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return np.diff(total[self.text_at])

    def _running(self) -> np.ndarray:
        if self._total is not None:
            return self._total
        codes = _CODES[_LOWER] if self.lower else _CODES
        total = np.zeros(len(self.raw) + 1, np.uint64)
        np.cumsum(codes[self.raw] * _power("up", _BASE, len(self.raw)), dtype=np.uint64, out=total[1:])
        self._total = total
        return total

    def hashes(self) -> np.ndarray:
        """A 64-bit hash for each word, the same for the same word anywhere."""
        total = self._running()
        return mix((total[self.ends] - total[self.starts]) * _power("down", _INVERSE, len(self.raw))[self.starts])

    def prefix_hashes(self, length: int) -> np.ndarray:
        """Hashes of the words' first ``length`` bytes; 0 for shorter words."""
        total = self._running()
        ends = np.minimum(self.starts + length, self.ends)
        found = mix((total[ends] - total[self.starts]) * _power("down", _INVERSE, len(self.raw))[self.starts])
        return np.where(self.ends - self.starts >= length, found, np.uint64(0))

    def word(self, i: int) -> str:
        return self.raw[self.starts[i] : self.ends[i]].tobytes().decode("utf-8", "replace")

    def shingles(self, size: int, short: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words, and the number of the word that each starts at.

        With ``short``, a text of fewer words (but one at least) has all its words as one run.
        """
        h = self.hashes()
        last = np.repeat(self.first[1:], self.counts)
        places = np.arange(len(h))
        full = places + size <= last
        padded = np.concatenate([h, np.zeros(size, np.uint64)])
        out = np.zeros(len(h), np.uint64)
        for k in range(size):
            part = padded[k : k + len(h)] * np.uint64(2 * k * k + 6 * k + 3)
            out += part if not short else np.where(places + k < last, part, np.uint64(0))
        keep = full
        if short:
            keep = full | ((places == np.repeat(self.first[:-1], self.counts)) & ~full)
        return mix(out[keep]), places[keep]


class HashSet:
    """Membership of many hashes in a small set, most of them settled by one look-up."""

    def __init__(self, values: np.ndarray | list[int]):
        self.values = np.unique(np.array(values, np.uint64))
        self.likely = np.zeros(1 << 16, bool)
        self.likely[self.values >> np.uint64(48)] = True

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Where ``hashes`` holds a member."""
        found = np.flatnonzero(self.likely[hashes >> np.uint64(48)])
        if not len(found):
            return found
        at = np.minimum(np.searchsorted(self.values, hashes[found]), len(self.values) - 1)
        return found[self.values[at] == hashes[found]]


def word_hash(word: str, length: int | None = None) -> int:
    """The hash that :class:`Words` gives a lower-case word, or its first ``length`` bytes."""
    raw = np.frombuffer(word.encode()[:length], np.uint8)
    total = (_CODES[_LOWER][raw] * _power("up", _BASE, len(raw))).sum(dtype=np.uint64)
    return int(mix(np.array([total], np.uint64))[0])
