"""A minimal acyclic transducer from words to token ids.

Words that share a beginning share states and, after minimisation, so do words
that share an ending.  Each transition carries how many words are passed over
by taking it; their sum along a word is the word's number, which points to its
ids.  The transducer is a few flat arrays in one byte string that a task maps
into memory.
"""

from __future__ import annotations

import mmap
import tempfile

import numpy as np


def build(words: dict[bytes, list[int]]) -> bytes:
    """Compile words (non-empty) with their ids."""
    register: dict[tuple, int] = {}
    states: list[tuple[bool, tuple[tuple[int, int], ...]]] = []
    sizes: list[int] = []

    def freeze(final: bool, edges: list[tuple[int, int]]) -> int:
        key = (final, tuple(edges))
        if key not in register:
            register[key] = len(states)
            states.append(key)
            sizes.append(final + sum(sizes[to] for _, to in edges))
        return register[key]

    path: list[list] = [[False, []]]
    previous = b""
    ordered = sorted(words)
    for word in [*ordered, b""]:
        shared = next((k for k, (x, y) in enumerate(zip(previous, word)) if x != y), min(len(previous), len(word)))
        while len(path) > shared + 1:
            final, edges = path.pop()
            path[-1][1].append((previous[len(path) - 1], freeze(final, edges)))
        path += [[False, []] for _ in word[shared:]]
        if word:
            path[-1][0] = True
        previous = word
    root = freeze(*path[0])

    edges = [(symbol, to) for _, out in states for symbol, to in out]
    first = np.cumsum([0] + [len(out) for _, out in states])
    skipped = []
    for final, out in states:
        before = int(final)
        for _, to in out:
            skipped.append(before)
            before += sizes[to]
    ids = [words[w] for w in ordered]
    parts = [
        first,
        [final for final, _ in states],
        [to for _, to in edges],
        skipped,
        np.cumsum([0] + [len(i) for i in ids]),
        [i for one in ids for i in one],
    ]
    arrays = [np.asarray(p, np.int32) for p in parts]
    head = np.array([root, *map(len, arrays)], np.int32)
    return b"".join([*(a.tobytes() for a in [head, *arrays]), bytes(symbol for symbol, _ in edges)])


class WordAutomaton:
    """Look words up in a compiled transducer."""

    def __init__(self, data: bytes):
        with tempfile.TemporaryFile() as file:
            file.write(data)
            file.flush()
            self._map = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        head = np.frombuffer(self._map, np.int32, 7)
        self._root = int(head[0])
        arrays, at = [], 28
        for size in head[1:].tolist():
            arrays.append(np.frombuffer(self._map, np.int32, size, at))
            at += 4 * size
        first, self._final, self._to, self._skipped, self._begin, self._ids = arrays
        symbols = np.frombuffer(self._map, np.uint8, len(self._to), at)
        #: State and symbol of every transition as one number, ascending; the last stands for none.
        self._edges = np.append(np.repeat(np.arange(len(first) - 1), np.diff(first)) << 8 | symbols, 1 << 62)

    def get_all(self, words: list[bytes]) -> list[bytes | None]:
        """Ids of each word as packed 32-bit integers, None for a word not held.

        All words take their next step together, so the cost of a step is
        shared; those without a transition drop out.
        """
        out: list[bytes | None] = [None] * len(words)
        data = np.frombuffer(b"".join(words), np.uint8)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(sizes) - sizes
        rows = np.flatnonzero(sizes)
        state, number = np.full(len(rows), self._root), np.zeros(len(rows), np.int64)
        depth = 0
        while len(rows):
            wanted = state << 8 | data[starts[rows] + depth]
            edge = np.searchsorted(self._edges, wanted)
            there = self._edges[edge] == wanted
            rows, edge = rows[there], edge[there]
            state, number = self._to[edge].astype(np.int64), number[there] + self._skipped[edge]
            depth += 1
            ended = sizes[rows] == depth
            held = ended & (self._final[state] > 0)
            begin, end = self._begin[number[held]].tolist(), self._begin[number[held] + 1].tolist()
            for row, low, high in zip(rows[held].tolist(), begin, end):
                out[row] = self._ids[low:high].tobytes()
            rows, state, number = rows[~ended], state[~ended], number[~ended]
        return out

    def get(self, word: bytes) -> list[int] | None:
        found = self.get_all([word])[0]
        return None if found is None else np.frombuffer(found, np.int32).tolist()
