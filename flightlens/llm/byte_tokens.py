"""Byte-level BPE token ids of whole texts, and texts from ids.

The tokenizer file fixes the ids.  A text is cut into pieces by the usual
byte-level pattern; frequent pieces are looked up in a memory-mapped word
automaton, others are merged pair by pair in rank order.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm.word_automaton import WordAutomaton, build
from flightlens.sources.sinks import cut_lineage

PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_SPACE, _LETTER, _NUMBER = r"\t-\r \x85\xa0", "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼½¾"
#: The same for texts of the first 256 characters, with the classes spelled out, which is twice as fast.
LATIN_PIECES = re.compile(
    f"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTER}]+| ?[{_NUMBER}]+| ?[^{_SPACE}{_LETTER}{_NUMBER}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
_ANY_SPACE = r"[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
#: A space after white space and before more of it, or at the end: part of a longer piece.
SPACE_IN_RUN = f"{_ANY_SPACE} (?:{_ANY_SPACE}|$)"
#: Most frequent pieces that the automaton holds; rarer ones are merged when met.
LEXICON_PIECES = 50_000
#: Share of all pieces that one must have to be a candidate, which bounds the
#: candidates to a million whatever the corpus.
LEXICON_SHARE = 1e-6
#: Pieces whose ids one worker remembers, over all its tasks, before it starts afresh.
REMEMBERED = 120_000
TEXTS_AT_ONCE = 250
#: Above every rank and every pair of ids.
NO_MERGE = 1 << 62
#: Pieces of similar length are merged together, in tables of these widths and at most so many rows.
TABLE_WIDTHS = 4, 6, 8, 10, 12, 16, 24, 64
TABLE_ROWS = 1 << 14


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies:
    printable Latin-1 characters for themselves, the others from 256 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}


class Vocabulary:
    """Pieces, merges and special tokens of a byte-level BPE tokenizer file."""

    def __init__(self, text: str):
        data = json.loads(text)
        letters = byte_letters()
        self.ids = {bytes(letters[c] for c in token): i for token, i in data["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.bytes = {i: token for token, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self._sizes = np.zeros(max(self.bytes) + 1, np.int64)
        self._sizes[list(self.bytes)] = [*map(len, self.bytes.values())]
        self.single = [self.ids[bytes([b])] for b in range(256)]
        #: A pair of ids, as one number, with the rank of its merge and, in the low 32 bits, the id it makes.
        self.merges: dict[int, int] = {}
        for rank, pair in enumerate(data["model"]["merges"]):
            left, right = (bytes(letters[c] for c in part) for part in (pair if isinstance(pair, list) else pair.split(" ")))
            self.merges.setdefault(self.ids[left] << 32 | self.ids[right], rank << 32 | self.ids[left + right])
        pairs = sorted(self.merges)
        self._pairs = np.array([*pairs, NO_MERGE])
        self._results = np.array([*map(self.merges.__getitem__, pairs), NO_MERGE])
        tokens = sorted(self.special, key=len, reverse=True)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, tokens)) + ")") if tokens else None

    def merge_all(self, pieces: list[bytes]) -> list[bytes]:
        """``merge`` for many non-empty pieces at once; ids as packed 32-bit integers."""
        out: list[bytes] = [b""] * len(pieces)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        low = 0
        for high in TABLE_WIDTHS:
            rows = np.flatnonzero((lengths > low) & (lengths <= high))
            low = high
            for begin in range(0, len(rows), TABLE_ROWS):
                self._merge_table(pieces, lengths, rows[begin : begin + TABLE_ROWS], high, out)
        for row in np.flatnonzero(lengths > low):
            out[row] = array("i", self.merge(pieces[row])).tobytes()
        return out

    def _merge_table(self, pieces: list[bytes], lengths: np.ndarray, rows: np.ndarray, width: int, out: list[bytes]) -> None:
        """Merge pieces of at most ``width`` bytes, one per table row: in every
        pass, each row makes its best merge and closes the gap; rows without
        one leave the table."""
        packed = b"".join(pieces[row].ljust(width, b"\0") for row in rows)
        ids = np.asarray(self.single)[np.frombuffer(packed, np.uint8).reshape(-1, width)]
        ids[np.arange(width) >= lengths[rows, None]] = -1
        found = self._merges_of(ids[:, :-1], ids[:, 1:])
        while len(rows):
            every = np.arange(len(rows))
            at = found.argmin(axis=1)
            best = found[every, at]
            done = best == NO_MERGE
            if done.any():
                ready = ids[done].astype(np.int32)
                data, step = ready.tobytes(), 4 * ready.shape[1]
                for k, (row, size) in enumerate(zip(rows[done].tolist(), (ready >= 0).sum(axis=1).tolist())):
                    out[row] = data[k * step : k * step + 4 * size]
                left = ~done
                rows, ids, found, at, best = rows[left], ids[left], found[left], at[left], best[left]
                every = np.arange(len(rows))
            if ids.shape[1] < 3:
                for row, merged in zip(rows.tolist(), (best & 0xFFFFFFFF).tolist()):
                    out[row] = array("i", [merged]).tobytes()
                return
            columns = np.arange(ids.shape[1] - 1)
            ids = np.where(columns > at[:, None], ids[:, 1:], ids[:, :-1])
            ids[every, at] = best & 0xFFFFFFFF
            found = np.where(columns[:-1] > at[:, None], found[:, 1:], found[:, :-1])
            before, after = np.flatnonzero(at > 0), np.flatnonzero(at < found.shape[1])
            found[before, at[before] - 1] = self._merges_of(ids[before, at[before] - 1], ids[before, at[before]])
            found[after, at[after]] = self._merges_of(ids[after, at[after]], ids[after, at[after] + 1])

    def _merges_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank and result of merging neighbours; NO_MERGE where there is none (-1 stands for no id)."""
        pairs = left << 32 | right
        place = np.searchsorted(self._pairs, pairs)
        return np.where((self._pairs[place] == pairs) & (right >= 0), self._results[place], NO_MERGE)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """Texts of lists of ids that lie end to end, ``counts`` ids each."""
        ends = np.concatenate([[0], np.cumsum(self._sizes[ids])])
        data = b"".join(map(self.bytes.__getitem__, ids.tolist()))
        cuts = ends[np.concatenate([[0], np.cumsum(counts)])].tolist()
        return [data[k:m].decode("utf-8", "replace") for k, m in zip(cuts, cuts[1:])]

    def merge(self, piece: bytes) -> list[int]:
        """Merge the best-ranked neighbours, leftmost first, until none is left."""
        ids = [self.single[b] for b in piece]
        if len(ids) > 200:
            return self._merge_long(ids)
        merges, none = self.merges.get, NO_MERGE
        found = [merges(a << 32 | b, none) for a, b in zip(ids, ids[1:])]
        while found:
            best = min(found)
            if best == none:
                break
            at = found.index(best)
            ids[at] = best & 0xFFFFFFFF
            del ids[at + 1]
            del found[at]
            if at:
                found[at - 1] = merges(ids[at - 1] << 32 | ids[at], none)
            if at < len(found):
                found[at] = merges(ids[at] << 32 | ids[at + 1], none)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same merges for a very long piece, with a heap of candidate pairs."""
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        heap: list[tuple[int, int, int]] = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] >= 0:
                pair = ids[at] << 32 | ids[after[at]]
                if pair in self.merges:
                    heappush(heap, (self.merges[pair], at, pair))

        for k in range(len(ids)):
            offer(k)
        while heap:
            merge, at, pair = heappop(heap)
            gone = after[at]
            if ids[at] < 0 or gone < 0 or ids[at] << 32 | ids[gone] != pair:
                continue
            ids[at], ids[gone], after[at] = merge & 0xFFFFFFFF, -1, after[gone]
            if after[at] >= 0:
                before[after[at]] = at
            offer(before[at])
            offer(at)
        return [i for i in ids if i >= 0]


def pieces_of(text: str) -> list[str]:
    """Cut a text where the tokenizer never merges across."""
    if not text.isascii():
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return PIECES.findall(text)
    return LATIN_PIECES.findall(text)


@lru_cache(maxsize=2)
def _vocabulary(text: str) -> Vocabulary:
    return Vocabulary(text)


def spaced_words(texts: pa.Array, tokens: Iterable[str] = ()) -> tuple[np.ndarray, pa.ListArray]:
    """Cut texts before every space, where the tokenizer never merges across.

    Returns the rows that can be cut so and their words, each with its space.
    Left out are null texts, texts with a space that belongs to a longer run
    of white space, and texts with one of the ``tokens`` or the mark used for
    cutting.
    """
    unable = [pc.match_substring_regex(texts, SPACE_IN_RUN), *(pc.match_substring(texts, token) for token in ["\0", *tokens])]
    able = pc.invert(pc.fill_null(reduce(pc.or_, unable), True))
    words = pc.split_pattern(pc.replace_substring(texts.filter(able), " ", "\0 "), "\0")
    return np.flatnonzero(able.to_numpy(zero_copy_only=False)), words


class PieceIds:
    """Ids of texts as packed 32-bit integers; remembers the pieces and words it has met."""

    def __init__(self, vocabulary: Vocabulary, automaton: WordAutomaton):
        self._vocabulary, self._automaton = vocabulary, automaton
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each whole text; special tokens in it become their own ids."""
        if len(self._known) >= REMEMBERED:
            self._known.clear()
        out = [b""] * len(texts)
        rows, words = spaced_words(texts, self._vocabulary.special)
        found = words.flatten().dictionary_encode()
        distinct = found.dictionary.to_pylist()
        self._learn_words(distinct)
        ids = pa.array(map(self._known.__getitem__, distinct), pa.large_binary()).take(found.indices)
        if len(ids):
            ends = np.frombuffer(ids.buffers()[1], np.int64)[words.offsets.to_numpy()].tolist()
            data = ids.buffers()[2].to_pybytes()
            for row, begin, end in zip(rows.tolist(), ends, ends[1:]):
                out[row] = data[begin:end]
        others = np.setdiff1d(np.arange(len(texts)), rows)
        cut = [self._pieces(text) if text else [] for text in texts.take(pa.array(others)).to_pylist()]
        self._learn(set().union(*cut))
        for row, pieces in zip(others.tolist(), cut):
            out[row] = b"".join(map(self._known.__getitem__, pieces))
        return out

    def _learn_words(self, words: list[str]) -> None:
        new = [word for word in words if word not in self._known]
        cut = [*map(pieces_of, new)]
        self._learn(set().union(*cut))
        known = self._known
        known.update((word, b"".join([known[p] for p in pieces])) for word, pieces in zip(new, cut) if len(pieces) != 1)

    def _learn(self, pieces: set[str]) -> None:
        new = [piece for piece in pieces if piece not in self._known]
        coded = [piece.encode() for piece in new]
        found = self._automaton.get_all(coded)
        for at, piece in enumerate(new):
            if piece in self._vocabulary.special:
                found[at] = array("i", [self._vocabulary.special[piece]]).tobytes()
        rare = [at for at, ids in enumerate(found) if ids is None]
        for at, ids in zip(rare, self._vocabulary.merge_all([coded[at] for at in rare])):
            found[at] = ids
        self._known.update(zip(new, found))

    def _pieces(self, text: str) -> list[str]:
        cut, special = self._vocabulary.cut, self._vocabulary.special
        if cut is None or not cut.search(text):
            return pieces_of(text)
        return [piece for part in cut.split(text) for piece in ([part] if part in special else pieces_of(part))]


@lru_cache(maxsize=1)
def _piece_ids(content: str, lexicon: bytes) -> PieceIds:
    """One per worker process, so tasks build on what earlier ones found."""
    return PieceIds(_vocabulary(content), WordAutomaton(lexicon))


def frequent_pieces(docs: DataFrame, text_column: str = "text") -> list[str]:
    """The most frequent pieces of all texts, ties in text order."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for begin in range(0, batch.num_rows, TEXTS_AT_ONCE):
                texts = batch.column(0).slice(begin, TEXTS_AT_ONCE)
                rows, words = spaced_words(texts)
                for word, n in zip(*(part.to_pylist() for part in words.flatten().value_counts().flatten())):
                    for piece in pieces_of(word):
                        found[piece] += n
                for row in np.setdiff1d(np.arange(len(texts)), rows):
                    found.update(pieces_of(texts[row].as_py() or ""))
            yield pa.record_batch({"piece": pa.array(found.keys(), pa.string()), "n": pa.array(found.values(), pa.int64())})

    pieces = docs.select(F.col(text_column).cast("string")).mapInArrow(count, "piece string, n long")
    counts = cut_lineage(pieces.where("length(piece) <= 64").groupBy("piece").agg(F.sum("n").alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    top = counts.where(F.col("n") >= total * LEXICON_SHARE).orderBy(F.desc("n"), "piece")
    return [r.piece for r in top.limit(LEXICON_PIECES).collect()]


def encode_texts(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, ids)`` with the token ids of every whole text.

    ``tokenizer_file`` is a byte-level BPE file in the tokenizers library's
    JSON format, read on the driver; its strings for special tokens become
    those tokens.  A null or empty text has no ids.  Rows with null or repeated
    document ids are encoded like any other.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        content = file.read()
    vocabulary = _vocabulary(content)
    lexicon = build({p.encode(): vocabulary.merge(p.encode()) for p in frequent_pieces(docs, text_column)})
    shared = docs.sparkSession.sparkContext.broadcast((content, lexicon))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content, lexicon = shared.value
        encoder = _piece_ids(content, lexicon)
        for batch in batches:
            for begin in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(begin, TEXTS_AT_ONCE)
                packed = encoder.encode(part.column(1))
                offsets = np.concatenate([[0], np.cumsum([len(p) // 4 for p in packed])]).astype(np.int32)
                ids = pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(packed), np.int32))
                yield pa.record_batch({"doc_id": part.column(0), "ids": ids})

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string"))
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``(doc_id, ids, text)``: the text that each list of ids stands for.
    Bytes that form no character become U+FFFD; null ids give an empty text."""
    with open(tokenizer_file, encoding="utf-8") as file:
        content = file.read()
    shared = encoded.sparkSession.sparkContext.broadcast(content)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(shared.value)
        for batch in batches:
            for begin in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(begin, TEXTS_AT_ONCE)
                ids = part.column(1)
                counts = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
                texts = vocabulary.decode(ids.flatten().to_numpy(), counts)
                yield pa.record_batch({"doc_id": part.column(0), "ids": ids, "text": pa.array(texts, pa.string())})

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, ids array<int>, text string")


def round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode and decode every document; digests of both results."""
    decoded = decode_ids(encode_texts(docs, tokenizer_file), tokenizer_file)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def tokenized_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of ``documents`` (tokenizers from TOKENIZER_DIR unless given)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return round_trip(spark.read.parquet(f"{tables_dir}/documents.parquet"), os.path.join(folder, "byte_bpe_50k.json"))
