"""A class-based bigram language model.

Exchange clustering gives every word seen a few times a class.  The probability of a
word is that of its class after the previous word's class, times that of the
word within its class.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm.words import Chunk, chunks
from flightlens.sources.sinks import cut_lineage

#: Occurrences from which a training word has a class of its own choice; all
#: rarer ones share one class.
CLASSED_FROM = 5
CLASSES = 64
ROUNDS = 8
END, OTHER = CLASSES, CLASSES + 1
WIDTH = CLASSES + 2


def _token_ids(tokens: np.ndarray, sorted_tokens: np.ndarray, missing: int) -> np.ndarray:
    """Place of each token in a sorted array, or ``missing``."""
    if not len(sorted_tokens):
        return np.full(len(tokens), missing)
    at = np.minimum(np.searchsorted(sorted_tokens, tokens), len(sorted_tokens) - 1)
    return np.where(sorted_tokens[at] == tokens, at, missing)


def token_counts(texts: DataFrame) -> DataFrame:
    """``(token, n)`` of all texts, tokens as 64-bit word hashes; every batch
    is counted before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [c.hashes for c in chunks(batch.column(0), lower=True)]
            token, n = np.unique(np.concatenate(parts) if parts else np.zeros(0, np.uint64), return_counts=True)
            yield pa.record_batch({"token": token.view(np.int64), "n": n})

    return texts.mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def _chained(chunk: Chunk, ids: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Each token of a chunk, text ends included, with the one before it; every
    text starts after an end."""
    size = len(chunk.counts)
    current = np.full(len(ids) + size, end)
    current[np.arange(len(ids)) + chunk.owner] = ids
    return np.concatenate([[end], current[:-1]]), current


def _squeezed(values: np.ndarray) -> bytes:
    """Compress numbers by byte planes: those of the high bytes are almost all zero."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _expanded(data: bytes, count: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, width * count, "zstd"), np.uint8).reshape(width, count)
    return np.ascontiguousarray(planes.T).view(kind).reshape(-1)


def neighbour_counts(texts: DataFrame, words: np.ndarray) -> DataFrame:
    """What stands after and before each classed word, many words to a row.

    ``(words, sizes, entries, counts)`` are packed arrays: the word ids, the
    entries of each, and per entry a neighbour's id and how often it stands
    there.  Neighbours before a word have their id raised by the number of ids.
    Entries are sorted and stored as steps; these and the counts are compressed.
    """
    end, other = len(words), len(words) + 1
    base = len(words) + 2

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [np.zeros(0, np.int64)]
            for chunk in chunks(batch.column(0), lower=True):
                before, current = _chained(chunk, _token_ids(chunk.hashes, words, other), end)
                codes.append(before * base + current)
            code, n = np.unique(np.concatenate(codes), return_counts=True)
            yield pa.record_batch({"code": code, "n": n})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = batch.column(1)
            entries, counts = (part.to_numpy() for part in near.flatten().flatten())
            sizes = near.value_lengths().to_numpy()
            order = np.argsort(np.repeat(np.arange(len(sizes)) << 32, sizes) + entries, kind="stable")
            steps = np.diff(entries[order], prepend=np.int32(0))
            row = {"words": batch.column(0).to_numpy().tobytes(), "sizes": sizes.tobytes()}
            yield pa.record_batch({k: [v] for k, v in (row | {"entries": _squeezed(steps), "counts": _squeezed(counts[order])}).items()})

    pairs = (
        texts.mapInArrow(pair, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
        .select(F.expr(f"int(code div {base})").alias("a"), F.expr(f"int(code % {base})").alias("b"), "n")
    )
    sides = F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("entry")),
                              F.struct(F.col("b").alias("word"), F.expr(f"int(a + {base})").alias("entry"))))
    return (
        pairs.select("n", sides.alias("s")).select("s.*", "n")
        .groupBy("word")
        .agg(F.collect_list(F.struct("entry", "n")).alias("near"))
        .mapInArrow(pack, "words binary, sizes binary, entries binary, counts binary")
    )


def _profiles(batches: Iterator[pa.RecordBatch], classes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word ids, and how often each class stands after and before each of them."""
    slots = np.concatenate([classes, classes + WIDTH])
    for batch in batches:
        for row in batch.to_pylist():
            words, sizes = (np.frombuffer(row[k], np.int32) for k in ("words", "sizes"))
            entries = np.cumsum(_expanded(row["entries"], int(sizes.sum()), np.int32), dtype=np.int32)
            counts = _expanded(row["counts"], len(entries), np.int64)
            at = np.repeat(np.arange(len(words)) * 2 * WIDTH, sizes) + slots[entries]
            yield words, np.bincount(at, counts, len(words) * 2 * WIDTH).reshape(-1, 2 * WIDTH)


def class_pairs(neighbours: DataFrame, classes: np.ndarray) -> np.ndarray:
    """How often each class follows each class; every task sends one matrix."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((WIDTH, WIDTH))
        for words, found in _profiles(batches, classes):
            np.add.at(total, classes[words], found[:, :WIDTH])
        yield pa.record_batch({"pairs": [total.reshape(-1)]})

    table = neighbours.mapInArrow(add, "pairs array<double>").toArrow()
    return table["pairs"].combine_chunks().flatten().to_numpy().reshape(-1, WIDTH, WIDTH).sum(0)


def _moved(neighbours: DataFrame, classes: np.ndarray, after: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Classes after every word went where its neighbours' classes weigh most;
    ``after`` and ``before`` hold the weight of a neighbour's class (row) for a
    class (column)."""
    weights = np.concatenate([after, before])[:, :CLASSES]

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, found in _profiles(batches, classes):
            score = found @ weights
            best = np.where(score.any(1), score.argmax(1), words % CLASSES)
            yield pa.record_batch({"word": words, "class": best.astype(np.int32)})

    table = neighbours.mapInArrow(choose, "word int, class int").toArrow()
    out = classes.copy()
    out[table["word"].to_numpy()] = table["class"].to_numpy()
    out[-2:] = END, OTHER
    return out


def exchange_classes(neighbours: DataFrame, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Class of every word id and the counts of class pairs.

    Words start in the class of the frequent word they stand next to most
    out of proportion.  In every round each word moves to the class under
    which its neighbours are likeliest, given the class pairs so far.  Tasks
    hold one byte per word id.
    """
    classes = np.full(len(totals), OTHER, np.uint8)
    common = np.argsort(-totals[:-2], kind="stable")[:CLASSES]
    classes[common] = np.arange(len(common))
    classes[-2:] = END, OTHER
    weight = np.zeros(WIDTH)
    weight[: len(common)] = 1 / np.maximum(1, totals[common])
    classes = _moved(neighbours, classes, np.diag(weight), np.diag(weight))
    for _ in range(ROUNDS):
        pairs = class_pairs(neighbours, classes)
        logs = np.log(pairs + 0.1)
        follows = logs - np.log(pairs.sum(1, keepdims=True) + 1)
        leads = logs - np.log(pairs.sum(0, keepdims=True) + 1)
        classes = _moved(neighbours, classes, follows.T, leads)
    return classes, class_pairs(neighbours, classes)


def score_texts(docs: DataFrame, held_out: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Learn from the documents for which the SQL condition ``held_out`` is not
    true, and score all documents.

    Returns ``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score)``; the scores are log10 probabilities under add-one word counts and
    under the class model.  A text's tokens are its lower-cased words and one
    end, so a null or empty text has one token.  Counts cover every training
    text; tokens that training lacks share the smoothing mass.  Rows that
    share an id, null included, are added up.  Every task holds the words that
    have a class of their own, so its memory grows with their number.
    """
    rows = docs.select(
        F.col(id_column).alias("doc_id"), F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"),
        F.col(text_column).cast("binary").alias("text"),
    )
    training = rows.where("not held_out").select("text")
    counts = cut_lineage(token_counts(training))
    ends = training.count()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, distinct = total + ends, distinct + (ends > 0)

    top = counts.where(F.col("n") >= CLASSED_FROM).toArrow()
    words, n = top["token"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(words)
    words, n = words[order], n[order]
    own = np.append(n, [ends, total - ends - n.sum()])
    classes, pairs = exchange_classes(cut_lineage(neighbour_counts(training, words)), own)

    step = np.log10(pairs + 0.5) - np.log10((pairs + 0.5).sum(1, keepdims=True))
    size = np.bincount(classes, own, CLASSES + 2)
    rest = math.log10(own[-1] + max(0, distinct - len(words) - 1) + 1)
    floor = math.log10(total + distinct + 1)
    end, other = len(words), len(words) + 1

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs = np.append(np.log10(n + 1), [0.0, 0.0])
        emission = np.log10(np.maximum(1, own)) - np.log10(np.maximum(1, size[classes]))
        emission[-1] = -rest
        for batch in batches:
            for chunk in chunks(batch.column(2), lower=True):
                texts = len(chunk.counts)
                ids = _token_ids(chunk.hashes, words, other)
                before, current = _chained(chunk, ids, end)
                owner = np.repeat(np.arange(texts), chunk.counts + 1)
                model = np.bincount(owner, step[classes[before], classes[current]] + emission[current], texts)
                base = np.bincount(chunk.owner, logs[ids], texts) + math.log10(ends + 1) - floor * (chunk.counts + 1)
                rare = np.flatnonzero(ids == other)
                offsets = np.concatenate([[0], np.cumsum(np.bincount(chunk.owner[rare], minlength=texts))]).astype(np.int32)
                yield pa.record_batch(
                    {
                        "doc_id": batch.column(0)[chunk.rows],
                        "held_out": batch.column(1)[chunk.rows],
                        "n_tokens": chunk.counts + 1,
                        "n_known": chunk.counts + (ends > 0) - np.diff(offsets),
                        "base_score": base,
                        "score": model,
                        "rare": pa.ListArray.from_arrays(offsets, chunk.hashes[rare].view(np.int64)),
                    }
                )

    kind = rows.schema["doc_id"].dataType.simpleString()
    scored = cut_lineage(
        rows.mapInArrow(
            score,
            f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, base_score double, score double, rare array<long>",
        )
    )
    gain = F.log10(F.col("n") + 1)
    joined = scored.select("doc_id", "held_out", F.explode("rare").alias("token")).join(counts, "token")
    rare = joined.select(
        "doc_id", "held_out", F.lit(0).cast("long").alias("n_tokens"), F.lit(1).cast("long").alias("n_known"),
        gain.alias("base_score"), gain.alias("score"),
    )
    return (
        scored.drop("rare").unionByName(rare)
        .groupBy("doc_id", "held_out")
        .agg(*[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")])
        .select("doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
    )


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of ``documents``; a seventh, chosen by a checksum of the id, is held out."""
    return score_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), "crc32(cast(cast(doc_id as string) as binary)) % 7 = 2")
