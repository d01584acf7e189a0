"""Rule measures of a text, and a test of how much its wording resembles
trusted texts rather than the raw corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm.words import Chunk, chunks, window_hashes
from flightlens.operators.marks import mark_keys, split_by_marks
from flightlens.sources.sinks import cut_lineage

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
#: Hash buckets of the two n-gram distributions.
BUCKETS = 1 << 16
#: Share of trusted texts that the threshold may fail.
TRUSTED_LOSS = 0.005
#: Width of the score steps in which the threshold is looked up.
SCORE_STEP = 0.001

_SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_UPPER = np.isin(np.arange(256), list(range(65, 91)))


def _per_text(flags: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return np.diff(total[np.concatenate([[0], ends])])


def repeated_words(chunk: Chunk) -> np.ndarray:
    """Words per document that lie in a three-word window found twice or more in it."""
    windows, start = chunk.windows(3)
    owner = chunk.owner[start]
    order = np.lexsort((windows, owner))
    same = (windows[order][1:] == windows[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    twice = np.zeros(len(windows), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    covered = np.zeros(len(chunk.hashes), bool)
    for k in range(3):
        covered[start[twice] + k] = True
    return np.bincount(chunk.owner[covered], minlength=len(chunk.counts))


def measures(chunk: Chunk) -> dict[str, np.ndarray]:
    """Counts per document of a chunk."""
    texts = [t or b"" for t in chunk.texts]
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    repeats = []
    for text in texts:
        lines = [line for line in text.split(b"\n") if line and not line.isspace()]
        repeats.append(len(lines) - len(set(lines)))
    return {
        "n_words": chunk.counts,
        "word_chars": _per_text(~_SPACE[data] & ((data & 0xC0) != 0x80), ends),
        "n_symbols": _per_text(_SYMBOL[data], ends),
        "n_upper": _per_text(_UPPER[data], ends),
        "n_dup_lines": np.array(repeats, np.int64),
        "n_repeat_words": repeated_words(chunk),
    }


def _ngrams(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs, and their documents."""
    pairs, start = chunk.windows(2)
    buckets = np.concatenate([window_hashes(chunk.hashes, 1), pairs]) >> np.uint64(48)
    return buckets.astype(np.int64), np.concatenate([chunk.owner, chunk.owner[start]])


def ngram_counts(texts: DataFrame) -> np.ndarray:
    """N-grams per bucket over the ``texts`` in the first column.

    Every task adds up its own documents and sends one row per bucket.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for chunk in chunks(batch.column(0), lower=False):
                total += np.bincount(_ngrams(chunk)[0], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.record_batch({"bucket": used, "n": total[used]})

    out = np.zeros(BUCKETS, np.int64)
    for bucket, n in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def documents_of(rows: DataFrame, known: DataFrame) -> DataFrame:
    """The rows whose ``doc_id`` is in ``known``; texts of hardly any others are shuffled."""
    hashed = rows.withColumn("_key", F.xxhash64("doc_id"))
    _, likely = split_by_marks(hashed, mark_keys(known.select(F.xxhash64("doc_id").alias("_key"))), "_key")
    return likely.drop("_key").join(known.hint("merge"), "doc_id", "left_semi")


def log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of each bucket under the two smoothed multinomials."""
    if not target.sum():
        return np.zeros(BUCKETS)
    return np.log((target + 1) / (target.sum() + BUCKETS)) - np.log((raw + 1) / (raw.sum() + BUCKETS))


def passing_score(scored: DataFrame) -> float | None:
    """The highest step that at most TRUSTED_LOSS of the scores lie below; None without scores.

    Scores are counted per step, so only as many rows as there are steps leave Spark.
    """
    steps = scored.groupBy(F.floor(F.col("score") / SCORE_STEP).alias("step")).count().toArrow().sort_by("step")
    if not steps.num_rows:
        return None
    below = np.cumsum(steps["count"].to_numpy())
    return float(steps["step"][int(np.searchsorted(below, TRUSTED_LOSS * below[-1], side="right"))].as_py() * SCORE_STEP)


def judge_quality(docs: DataFrame, trusted: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Measure and judge every document.

    ``trusted`` holds ids of documents known to be good in its first column;
    all of them shape the target.  The score is the mean log-likelihood ratio
    of a text's words and word pairs between the trusted texts and the whole
    corpus.  The threshold is the score, in steps of SCORE_STEP, that all but
    TRUSTED_LOSS of the trusted texts reach, so it depends on nothing but the
    tables.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, score``.  A null or empty text has no
    words, scores 0 and fails the base rules.  Every row is judged, also one with
    a null or repeated id; a null id is never trusted.  Without trusted documents
    only the base rules decide.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    known = trusted.select(F.col(trusted.columns[0]).cast("long").alias("doc_id")).dropna().distinct()
    ratios = log_ratios(ngram_counts(documents_of(rows, known).select("text")), ngram_counts(rows.select("text")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1), lower=False):
                buckets, owner = _ngrams(chunk)
                total = np.bincount(owner, ratios[buckets], len(chunk.counts))
                found = measures(chunk)
                found.pop("n_upper")
                yield pa.record_batch(
                    {"doc_id": batch.column(0)[chunk.rows]}
                    | {k: v.astype(np.int64) for k, v in found.items()}
                    | {"score": total / np.maximum(1, np.bincount(owner, minlength=len(chunk.counts)))}
                )

    scored = cut_lineage(
        rows.mapInArrow(
            score,
            "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, score double",
        )
    )
    threshold = passing_score(scored.where(F.col("n_words") >= MIN_WORDS).join(known, "doc_id", "left_semi"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    above = F.lit(True) if threshold is None else F.col("score") >= threshold
    return scored.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & above).alias("kept"), "score",
    )


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of ``documents``, with the well-rated ones of ``labels`` as trusted."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return judge_quality(
        spark.read.parquet(f"{tables_dir}/documents.parquet"), labels.where("quality = 1 and toxic = 0").select("doc_id")
    )
