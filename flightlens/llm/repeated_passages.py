"""Removal of passages that an earlier document already holds.

A passage is made of phrases of 13 words.  All phrases are dealt into reference
blocks by anchor, the least hashed five-word run of a phrase, so equal phrases
always meet in one block; neighbouring phrases mostly share their anchor and
travel in one row.  A block finds the phrases that also start in a document
with a smaller id, and joins neighbouring finds into factors: stretches of a
document that earlier documents hold.  Phrases are compared by a 64-bit anchor
and a 64-bit mark of their own, not word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm.words import Chunk, chunks, mix, window_hashes
from flightlens.operators.marks import mark_keys, split_by_marks
from flightlens.sources.sinks import cut_lineage

PHRASE_WORDS = 13
ANCHOR_WORDS = 5
_ANCHORS = PHRASE_WORDS - ANCHOR_WORDS + 1
FACTOR_SCHEMA = "doc_id long, start int, phrases int"
HEAD_BYTES = 12
_SIGN = np.uint64(1 << 63)
#: Stands before the phrase count of a stretch that is settled already.
SETTLED = np.uint64(0)


def _runs(*changes: np.ndarray) -> np.ndarray:
    """First indexes of runs, given arrays that are true where a run must end."""
    new = np.ones(len(changes[0]) + 1, bool)
    new[1:] = np.logical_or.reduce(changes)
    return np.flatnonzero(new)


def _rows(anchor: np.ndarray, doc: np.ndarray, start: np.ndarray, values: np.ndarray, begin: np.ndarray) -> pa.RecordBatch:
    """One row per slice of 64-bit ``values``: its anchor, and in one binary
    field the document, the first word and the slice.  Ids are written so that
    the field sorts by document."""
    head = np.empty((len(begin), HEAD_BYTES), np.uint8)
    head[:, :8] = (doc.astype(np.int64).view(np.uint64) ^ _SIGN).astype(">u8").view(np.uint8).reshape(-1, 8)
    head[:, 8:] = start.astype("<i4").view(np.uint8).reshape(-1, 4)
    sizes = np.diff(np.append(begin, len(values))) * 8
    ends = np.cumsum(sizes + HEAD_BYTES)
    first = ends - sizes - HEAD_BYTES
    out = np.empty(ends[-1] if len(ends) else 0, np.uint8)
    is_head = np.zeros(len(out), bool)
    is_head[(first[:, None] + np.arange(HEAD_BYTES)).reshape(-1)] = True
    out[is_head], out[~is_head] = head.reshape(-1), values.view(np.uint8)
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    packed = pa.BinaryArray.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer(offsets), pa.py_buffer(out)])
    return pa.record_batch({"anchor": anchor.view(np.int64), "phrases": packed})


def _phrase_rows(ids: np.ndarray, chunk: Chunk) -> Iterator[pa.RecordBatch]:
    phrases, start = chunk.windows(PHRASE_WORDS)
    if not len(phrases):
        return
    owner = ids[chunk.owner[start]]
    place = (start - chunk.first[chunk.owner[start]]).astype(np.int32)

    order = np.lexsort((owner, phrases))
    new = np.r_[True, phrases[order][1:] != phrases[order][:-1]]
    earliest = np.empty_like(owner)
    earliest[order] = owner[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    repeat = np.flatnonzero(owner > earliest)
    if len(repeat):
        begin = _runs(np.diff(start[repeat]) != 1, np.diff(owner[repeat]) != 0)
        length = np.diff(np.append(begin, len(repeat))).astype(np.int32)
        first = repeat[begin]
        settled = np.stack([np.full(len(begin), SETTLED), length.astype(np.uint64)], axis=1).reshape(-1)
        yield _rows(mix(phrases[first] + start[first].astype(np.uint64)), owner[first], place[first], settled, np.arange(len(begin)) * 2)

    ask = np.flatnonzero(owner == earliest)
    anchors = window_hashes(chunk.hashes, ANCHOR_WORDS)
    at = start[ask]
    best, where = anchors[at], at.copy()
    for k in range(1, _ANCHORS):
        other = anchors[at + k]
        less = other < best
        best[less], where[less] = other[less], at[less] + k
    begin = _runs(np.diff(where) != 0, np.diff(at) != 1)
    yield _rows(best[begin], owner[ask][begin], place[ask][begin], np.maximum(phrases[ask], np.uint64(1)), begin)


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows for the reference blocks: an anchor, where its phrases start, and
    the hash of each phrase.

    Repeats within a chunk of documents are settled here, so a passage that
    many documents share sends one row per chunk; the settled stretches pass
    through as finished factors.
    """
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for chunk in chunks(batch.column(1), lower=False):
            yield from _phrase_rows(ids[chunk.rows], chunk)


def _factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find repeated phrases in rows sorted by anchor and document.

    Only the distinct phrases of the anchor at hand are remembered between
    batches, with the first document of each.
    """
    kept_anchor, kept_marks, kept_docs = None, np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        anchor, column = batch.column(0).to_numpy(), batch.column(1)
        offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
        data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        first_byte = offsets[:-1] - offsets[0]
        at_head = first_byte[:, None] + np.arange(HEAD_BYTES)
        head = data[at_head]
        doc = (np.ascontiguousarray(head[:, :8]).view(">u8").reshape(-1).astype(np.uint64) ^ _SIGN).view(np.int64)
        start = np.ascontiguousarray(head[:, 8:]).view("<i4").reshape(-1)
        is_mark = np.ones(len(data), bool)
        is_mark[at_head.reshape(-1)] = False
        marks = data[is_mark].view(np.uint64)
        counts = (np.diff(offsets) - HEAD_BYTES) // 8
        begin_mark = np.cumsum(counts) - counts
        done = marks[begin_mark] == SETTLED
        settled = np.flatnonzero(done)
        lengths = marks[begin_mark[settled] + 1].astype(np.int64)

        if anchor[0] != kept_anchor:
            kept_marks, kept_docs = kept_marks[:0], kept_docs[:0]
        row = np.repeat(np.arange(len(anchor)), counts)
        live = ~done[row]
        place, row, marks = (start[row] + np.arange(len(row)) - begin_mark[row])[live], row[live], marks[live]
        block = np.cumsum(np.r_[False, anchor[1:] != anchor[:-1]])
        key, group = np.concatenate([kept_marks, marks]), np.concatenate([np.zeros(len(kept_marks), np.int64), block[row]])
        owner = np.concatenate([kept_docs, doc[row]])
        order = np.lexsort((key, group))
        new = np.ones(len(key), bool)
        new[1:] = (key[order][1:] != key[order][:-1]) | (group[order][1:] != group[order][:-1])
        leaders = order[new]
        first = np.empty_like(owner)
        first[order] = owner[leaders][np.cumsum(new) - 1]

        last = leaders[group[leaders] == block[-1]]
        kept_anchor, kept_marks, kept_docs = anchor[-1], key[last], owner[last]

        found = np.flatnonzero((first < owner)[len(owner) - len(row) :])
        begin = _runs(np.diff(place[found]) != 1, np.diff(row[found]) != 0) if len(found) else found
        yield pa.record_batch(
            {
                "doc_id": np.concatenate([doc[row[found[begin]]], doc[settled]]),
                "start": np.concatenate([place[found[begin]], start[settled]]).astype(np.int32),
                "phrases": np.concatenate([np.diff(np.append(begin, len(found))), lengths]).astype(np.int32),
            }
        )


def repeated_factors(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, start, phrases)``: stretches of 13-word phrases that also
    start in a document with a smaller id, by first word and phrase count."""
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary")).where("doc_id is not null")
    return (
        rows.mapInArrow(_phrases, "anchor long, phrases binary")
        .repartition("anchor")
        .sortWithinPartitions("anchor", "phrases")
        .mapInArrow(_factors, FACTOR_SCHEMA)
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        totals, removed, texts = [], [], []
        for text, factors in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            words = text.split() if text else []
            if factors:
                edge = np.zeros(len(words) + PHRASE_WORDS, np.int32)
                np.add.at(edge, [f["start"] for f in factors], 1)
                np.add.at(edge, [f["start"] + f["phrases"] + PHRASE_WORDS - 1 for f in factors], -1)
                keep = np.cumsum(edge)[: len(words)] == 0
                texts.append(b" ".join([w for w, k in zip(words, keep.tolist()) if k]))
                removed.append(int(len(words) - keep.sum()))
            else:
                texts.append(b" ".join(words))
                removed.append(0)
            totals.append(len(words))
        yield pa.record_batch(
            {
                "doc_id": batch.column(0),
                "n_words": pa.array(totals, pa.int64()),
                "n_removed": pa.array(removed, pa.int64()),
                "kept_text": pa.array(texts, pa.binary()).cast(pa.string()),
                "source": batch.column(3),
            }
        )


def remove_repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", carry: list[str] | None = None
) -> DataFrame:
    """Take out every word of a 13-word phrase that also starts in a document
    with a smaller id.

    Returns ``(doc_id, n_words, n_removed, kept_text, source)``: the kept words
    joined by one space, and the columns named in ``carry`` as one struct, so
    their names never clash.  A null or empty text has no words.  The smallest
    id keeps a passage; a repeat inside one document stays.  Rows with a null
    id keep all words and are no reference; rows that repeat an id lose the
    words that any of them loses.  Only texts that lose words are shuffled.
    """
    factors = cut_lineage(
        repeated_factors(docs, id_column, text_column)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "phrases")).alias("factors"))
    )
    texts = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.col(text_column).cast("binary").alias("text"),
        F.struct(*[F.col(c) for c in carry or [id_column]]).alias("source"),
    )
    whole, touched = split_by_marks(
        texts.withColumn("id_hash", F.xxhash64("doc_id")), mark_keys(factors.select(F.xxhash64("doc_id").alias("id_hash"))), "id_hash"
    )
    cut = touched.join(factors, "doc_id", "left").select("doc_id", "text", "factors", "source")
    joined = whole.select("doc_id", "text", F.lit(None).cast(factors.schema["factors"].dataType).alias("factors"), "source").unionByName(cut)
    source = joined.schema["source"].dataType.simpleString()
    return joined.mapInArrow(_cut, f"doc_id long, n_words long, n_removed long, kept_text string, source {source}")


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document of ``documents``, as word counts and a digest."""
    kept = remove_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
