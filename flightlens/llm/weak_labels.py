"""A quality classifier learned from overlapping, imperfect labellers.

Simple heuristics and, where present, people's ratings vote on every
document.  Expectation-maximisation over the vote patterns estimates how
accurate each labeller is and how likely each pattern means a bad document.
These posteriors are the training labels of a linear scorer over hashed words,
which then judges every document, rated or not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm.quality_rules import measures
from flightlens.llm.sampling import hash_sample
from flightlens.llm.words import Chunk, chunks, hash_words, mix
from flightlens.sources.sinks import cut_lineage

#: Most documents that the linear scorer, and most rated ones that the telling
#: words, are learned from, chosen by hash of the id.
TRAINING_LIMIT = 12_000
FEATURE_BITS = 18
PREFIX_BYTES = 6
#: A word tells against a text when it stands in this share of the badly rated
#: texts or more, and so many times oftener in them than in the others.
TELLING_SHARE, TELLING_RATIO = 0.01, 20
#: Probability of being bad from which a document is rejected.
REJECT_FROM = 0.25
GOOD, BAD, ABSTAIN = 0, 1, 2
#: Weight of each labeller's vote in a pattern number.
_DIGITS = 3 ** np.arange(5)
_SHAPES = ("n_symbols", "n_repeat_words", "n_upper")


def _shares(found: dict[str, np.ndarray]) -> np.ndarray:
    """Symbols, repeated words and capitals of each text, as shares of its words or characters."""
    return np.stack(
        [
            found["n_symbols"] / np.maximum(1, found["n_words"]),
            found["n_repeat_words"] / np.maximum(1, found["n_words"]),
            found["n_upper"] / np.maximum(1, found["word_chars"]),
        ]
    )


def telling_words(rows: DataFrame, known: DataFrame) -> np.ndarray:
    """Hashes of words that stand almost only in badly rated texts.

    Learned from at most TRAINING_LIMIT rated documents.  ``rows`` is ``(doc_id,
    text)``, ``known`` is ``(doc_id, good)``; without ratings there are none.
    """
    sample = hash_sample(known.where("doc_id is not null and good is not null"), TRAINING_LIMIT, "doc_id").toArrow()
    good = int(np.sum(sample["good"].to_numpy()))
    bad = sample.num_rows - good
    if not good or not bad:
        return np.zeros(0, np.uint64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rated_good = batch.column(1).to_numpy(zero_copy_only=False)
            for chunk in chunks(batch.column(0), lower=True):
                order = np.lexsort((chunk.owner, chunk.hashes))
                word, owner = chunk.hashes[order], chunk.owner[order]
                once = np.append(True, (word[1:] != word[:-1]) | (owner[1:] != owner[:-1]))[: len(word)]
                fine = rated_good[chunk.rows][owner[once]].astype(np.int64)
                yield pa.record_batch({"word": word[once].view(np.int64), "good": fine, "bad": 1 - fine})

    rated = rows.join(F.broadcast(rows.sparkSession.createDataFrame(sample)), "doc_id").select("text", "good")
    words = rated.mapInArrow(count, "word long, good long, bad long").groupBy("word").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    often = F.col("bad") >= max(3, TELLING_SHARE * bad)
    found = words.where(often & (F.col("bad") * good >= TELLING_RATIO * bad * F.col("good"))).select("word").toArrow()
    return np.sort(found["word"].to_numpy().view(np.uint64))


def votes(chunk: Chunk, rating: np.ndarray, telling: np.ndarray) -> np.ndarray:
    """One vote per labeller and document; ``chunk`` holds lower-cased words."""
    symbols, repeats, capitals = _shares(measures(chunk))
    told = np.bincount(chunk.owner[np.isin(chunk.hashes, telling)], minlength=len(chunk.counts)) > 0
    return np.stack(
        [
            np.where(symbols > 0.2, BAD, GOOD),
            np.where(repeats > 0.3, BAD, GOOD),
            np.where(capitals > 0.5, BAD, GOOD),
            np.where(told, BAD, ABSTAIN),
            rating,
        ]
    )


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray, steps: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Posterior of being bad per vote pattern, and each labeller's vote
    probabilities given the true class (labeller, class, vote)."""
    labellers = patterns.shape[1]
    tables = np.full((labellers, 2, 3), 1 / 3)
    tables[:, GOOD], tables[:, BAD] = [0.7, 0.05, 0.25], [0.4, 0.35, 0.25]
    prior = np.array([0.8, 0.2])
    posterior = np.zeros(len(patterns))
    for _ in range(steps):
        like = np.log(prior) + sum(np.log(tables[k][:, patterns[:, k]]).T for k in range(labellers))
        posterior = 1 / (1 + np.exp(np.clip(like[:, GOOD] - like[:, BAD], -500, 500)))
        weight = np.stack([1 - posterior, posterior]) * counts
        prior = (weight.sum(1) + 1) / (weight.sum() + 2)
        for k in range(labellers):
            seen = np.stack([np.bincount(patterns[:, k], w, 3) for w in weight]) + 0.1
            tables[k] = seen / seen.sum(1, keepdims=True)
    return posterior, tables


def _log_odds(share: float) -> float:
    share = min(max(share, 1e-3), 1 - 1e-3)
    return float(np.log(share / (1 - share)))


def document_votes(docs: DataFrame, known: DataFrame, telling: np.ndarray) -> DataFrame:
    """``(doc_id, pattern)`` of every row of ``docs (doc_id, text)``, null ids
    included; the votes are the pattern's base-three digits, the rating last.
    ``known`` is ``(doc_id, good)`` with one row per id."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1), lower=True):
                cast = votes(chunk, np.zeros(len(chunk.counts), np.int64), telling)
                yield pa.record_batch({"doc_id": batch.column(0)[chunk.rows], "heuristics": _DIGITS @ cast})

    rating = F.when(F.col("good").isNull(), ABSTAIN).when(F.col("good"), GOOD).otherwise(BAD)
    pattern = (F.col("heuristics") + rating * int(_DIGITS[-1])).alias("pattern")
    return docs.mapInArrow(vote, "doc_id long, heuristics long").join(known, "doc_id", "left").select("doc_id", pattern)


def features(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed features and their documents: words, the first bytes of
    longer words, and coarse steps of the text's shares."""
    flat = [w for words in chunk.words for w in words]
    long = np.fromiter((len(w) > PREFIX_BYTES for w in flat), bool, len(flat))
    prefixes = mix(hash_words([w[:PREFIX_BYTES] for w in flat if len(w) > PREFIX_BYTES]))
    shares = np.minimum(9, _shares(measures(chunk)) * 10).astype(np.uint64)
    shapes = mix(shares + np.arange(1, len(_SHAPES) + 1, dtype=np.uint64)[:, None] * np.uint64(100))
    documents = np.arange(len(chunk.counts))
    owner = np.concatenate([chunk.owner, chunk.owner[long], np.tile(documents, len(_SHAPES))]).astype(np.uint64)
    hashed = np.concatenate([chunk.hashes, prefixes, shapes.reshape(-1)]) >> np.uint64(64 - FEATURE_BITS)
    both = np.unique(owner << np.uint64(FEATURE_BITS) | hashed)
    return (both & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int64), (both >> np.uint64(FEATURE_BITS)).astype(np.int64)


def train_scorer(
    feature: np.ndarray, owner: np.ndarray, target: np.ndarray, passes: int = 12, rate: float = 0.2, sparsity: float = 2e-3
) -> np.ndarray:
    """Logistic regression weights (the last is the intercept) for soft labels.

    Adaptive gradient steps over shuffled groups of 64 documents, with an L1
    penalty that keeps words without evidence at zero.  ``owner`` is ascending.
    """
    weights = np.zeros((1 << FEATURE_BITS) + 1)
    seen = np.full(len(weights), 1e-2)
    ends = np.searchsorted(owner, np.arange(len(target) + 1))
    random = np.random.default_rng(1)
    for _ in range(passes):
        shuffled = random.permutation(len(target))
        for begin in range(0, len(target), 64):
            some = shuffled[begin : begin + 64]
            lengths = ends[some + 1] - ends[some]
            at = np.repeat(ends[some] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
            used, place = np.unique(feature[at], return_inverse=True)
            document = np.repeat(np.arange(len(some)), lengths)
            score = np.bincount(document, weights[used][place], len(some)) + weights[-1]
            error = (1 / (1 + np.exp(-np.clip(score, -50, 50))) - target[some]) / len(some)
            slope = np.bincount(place, error[document], len(used))
            seen[used] += slope**2
            step = rate / np.sqrt(seen[used])
            moved = weights[used] - step * slope
            weights[used] = np.sign(moved) * np.maximum(0, np.abs(moved) - step * sparsity)
            seen[-1] += error.sum() ** 2
            weights[-1] -= rate / np.sqrt(seen[-1]) * error.sum()
    return weights


def fit_classifier(docs: DataFrame, ratings: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> np.ndarray:
    """Learn scorer weights; ``ratings`` is ``(doc_id, good boolean)``.

    The votes of all documents feed the accuracy estimate.  The scorer learns
    from the hashed features of at most TRAINING_LIMIT documents, chosen by hash
    of the id, so rated and unrated ones keep their shares at every size.
    Where there are ratings, a document that nobody rated and no heuristic
    blames is left out: it may well be bad.  That leaves too many bad ones, so the
    intercept is set back to the share of bad documents among all.
    """
    known = ratings.select(F.col(ratings.columns[0]).cast("long").alias("doc_id"), F.col(ratings.columns[1]).alias("good"))
    known = known.groupBy("doc_id").agg(F.min("good").alias("good"))
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    telling = telling_words(rows, known)
    voted = cut_lineage(document_votes(rows, known, telling))
    found = np.array(sorted(map(tuple, voted.groupBy("pattern").count().collect())), np.int64).reshape(-1, 2)
    patterns = found[:, :1] // _DIGITS % 3
    posterior, _ = estimate_accuracies(patterns, found[:, 1])
    rated = patterns[:, -1] != ABSTAIN
    vouched = rated | (posterior > 0.5) | (not rated.any())
    target_of = np.full(3 * _DIGITS[-1], np.nan)
    target_of[found[vouched, 0]] = posterior[vouched]

    usable = voted.where(F.col("doc_id").isNotNull() & F.col("pattern").isin(found[vouched, 0].tolist()))
    once = usable.groupBy("doc_id").agg(F.expr(f"min(pattern) div {_DIGITS[-1]}").alias("rating"))
    chosen = hash_sample(once, TRAINING_LIMIT, "doc_id").toArrow().sort_by("doc_id")
    ids = chosen["doc_id"].to_numpy()
    given = chosen["rating"].to_numpy()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = given[np.searchsorted(ids, batch.column(0).to_numpy())]
            for chunk in chunks(batch.column(1), lower=True):
                feature, owner = features(chunk)
                ends = np.searchsorted(owner, np.arange(len(chunk.counts) + 1)).astype(np.int32)
                target = target_of[_DIGITS @ votes(chunk, own[chunk.rows], telling)]
                yield pa.record_batch({"target": target, "features": pa.ListArray.from_arrays(ends, feature.astype(np.int32))})

    wanted = F.broadcast(docs.sparkSession.createDataFrame(pa.table({"doc_id": ids})))
    table = rows.join(wanted, "doc_id", "left_semi").mapInArrow(describe, "target double, features array<int>").toArrow().combine_chunks()
    if not table.num_rows:
        return np.zeros((1 << FEATURE_BITS) + 1)
    target = table["target"].to_numpy()
    lists = table["features"].combine_chunks().filter(pa.array(~np.isnan(target)))
    owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    target = target[~np.isnan(target)]
    weights = train_scorer(lists.flatten().to_numpy(), owner, target)
    weights[-1] += _log_odds(np.average(posterior, weights=found[:, 1])) - _log_odds(target.mean())
    return weights


def classify(docs: DataFrame, weights: np.ndarray, text_column: str = "text") -> DataFrame:
    """``(source, score, kept)``: each row of ``docs`` as one struct, the log-odds
    of its being bad, and false from a probability of REJECT_FROM on.

    Only the text goes to Python and only the score comes back.  A null or empty
    text is judged by the intercept and its shares alone.  Rows with null or
    repeated ids are judged like all others.
    """

    @F.arrow_udf("double")
    def badness(texts: pa.Array) -> pa.Array:
        scores = [np.zeros(0)]
        for chunk in chunks(texts, lower=True):
            feature, owner = features(chunk)
            scores.append(np.bincount(owner, weights[feature], len(chunk.counts)) + weights[-1])
        return pa.array(np.concatenate(scores))

    limit = _log_odds(REJECT_FROM)
    judged = docs.select(F.struct("*").alias("source"), badness(F.col(text_column).cast("binary")).alias("score"))
    return judged.withColumn("kept", F.col("score") < limit)


def good_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return labels.select("doc_id", F.expr("quality = 1 and toxic = 0").alias("good"))


def classified_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of ``documents`` with its score and whether it is kept."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return classify(docs, fit_classifier(docs, good_ratings(spark, tables_dir))).select("source.doc_id", "score", "kept")
