"""Words and word windows as 64-bit hashes, shared by the corpus operators.

Texts travel as UTF-8 bytes.  ``bytes.split`` cuts at exactly the six ASCII
white-space characters and ``bytes.lower`` changes only A to Z, which are the
word rules of these operators.  Work runs over chunks of several documents at
a time, so numpy calls stay few for short texts and arrays stay small for
long ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

CHUNK_BYTES = 1 << 19
TEXTS_AT_ONCE = 500
_SHIFT = np.uint64(32)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    out = (values ^ (values >> _SHIFT)) * np.uint64(0xD6E8FEB86659FD93)
    out = (out ^ (out >> _SHIFT)) * np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> _SHIFT)


def odd_multipliers(count: int, seed: int = 1) -> np.ndarray:
    """Fixed odd 64-bit factors, made by rule so every task has the same ones."""
    return mix(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(2 * seed + 1)) | np.uint64(1)


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` consecutive words."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    factors = odd_multipliers(size)
    out = np.zeros(count, np.uint64)
    for k in range(size):
        out += hashes[k : k + count] * factors[k]
    return mix(out)


class Chunk:
    """Some documents of a batch with their words laid end to end.

    ``rows`` is the slice of the batch, ``texts`` its texts, ``hashes`` the word hashes, ``counts``
    the words per document, ``owner`` the document (from 0) of each word and
    ``first`` the index of each document's first word.
    """

    def __init__(self, rows: slice, texts: list[bytes | None], lower: bool):
        self.rows = rows
        self.texts = texts
        self.words = [(t.lower() if lower else t).split() if t else [] for t in texts]
        self.counts = np.fromiter(map(len, self.words), np.int64, len(texts))
        self.hashes = np.concatenate([hash_words(w) for w in self.words]) if texts else np.zeros(0, np.uint64)
        self.owner = np.repeat(np.arange(len(texts)), self.counts)
        self.first = np.cumsum(self.counts) - self.counts

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all windows that lie in one document, and their first words."""
        hashes = window_hashes(self.hashes, size)
        start = np.flatnonzero(self.owner[: len(hashes)] == self.owner[size - 1 :]) if len(hashes) else np.zeros(0, np.int64)
        return hashes[start], start


def chunks(texts: pa.Array, lower: bool) -> Iterator[Chunk]:
    """Cut a batch of texts (binary, nulls allowed) into chunks of bounded size.

    Only a few hundred texts are Python objects at a time, and memory that Arrow
    no longer needs goes back to the system, for workers share a machine.
    """
    held: list[bytes | None] = []
    begin = held_bytes = 0
    for at in range(0, len(texts), TEXTS_AT_ONCE):
        for text in texts.slice(at, TEXTS_AT_ONCE).to_pylist():
            held.append(text)
            held_bytes += len(text) if text else 0
            if held_bytes >= CHUNK_BYTES:
                yield Chunk(slice(begin, begin + len(held)), held, lower)
                begin, held, held_bytes = begin + len(held), [], 0
    if held:
        yield Chunk(slice(begin, begin + len(held)), held, lower)
    pa.default_memory_pool().release_unused()
