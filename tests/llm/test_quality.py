"""Rule measures against plain Python, and held-out accuracy of both judges."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import functions as F

from flightlens.llm import quality_rules as qr
from flightlens.llm import weak_labels as wl


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    twice = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
        sum(x in lines[:i] for i, x in enumerate(lines)), len(twice),
    )


def test_measures_equal_plain_python(spark):
    texts = [
        None, "", " \n \n", "a b c a b c", "x x x x", "é ß #tag\né ß #tag\n\n\né ß #tag \r\nend", "a|b <c> 100% $5 & *",
        "one two\x0bthree\x0cfour one two three four " * 10, "word " * 60,
    ]
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    found = qr.judge_quality(docs, spark.createDataFrame([], "doc_id long")).collect()
    assert {r[0]: tuple(r[1:6]) for r in found} == {i: plain_measures(t) for i, t in enumerate(texts)}
    assert all(r.kept is not r.base_failed for r in found)
    assert qr.judge_quality(docs.limit(0), docs.select("doc_id")).collect() == []


def test_score_and_threshold_equal_plain_python(spark, monkeypatch):
    monkeypatch.setattr(qr, "TRUSTED_LOSS", 0.2)
    rng = np.random.default_rng(4)
    words = np.array([f"w{k}" for k in range(300)])
    texts = {i: " ".join(rng.choice(words[(i % 3) * 60 :], 50 + i)) for i in range(60)} | {60: None, 61: "short"}
    trusted = [i for i in texts if i % 3 == 0]
    docs = spark.createDataFrame([*texts.items(), (None, texts[1])], "doc_id long, text string")
    found = qr.judge_quality(docs, spark.createDataFrame([(i,) for i in [*trusted, 0, None]], "id long")).collect()

    def buckets(text):
        hashes = wl.hash_words([w.encode() for w in (text or "").split()])
        return [int(h) >> 48 for size in (1, 2) for h in qr.window_hashes(hashes, size)]

    raw = np.bincount([b for t in [*texts.values(), texts[1]] for b in buckets(t)], minlength=qr.BUCKETS)
    target = np.bincount([b for i in trusted for b in buckets(texts[i])], minlength=qr.BUCKETS)
    ratio = np.log((target + 1) / (target.sum() + qr.BUCKETS)) - np.log((raw + 1) / (raw.sum() + qr.BUCKETS))
    scores = {i: np.mean(ratio[buckets(t)]) if t else 0.0 for i, t in texts.items()}
    judged = {r.doc_id: r for r in found}
    assert len(found) == 63 and all(abs(judged[i].score - s) < 1e-9 for i, s in scores.items())
    ranked = sorted(scores[i] for i in trusted if len((texts[i] or "").split()) >= 50)
    limit = np.floor(ranked[int(0.2 * len(ranked))] / qr.SCORE_STEP) * qr.SCORE_STEP
    for i, text in texts.items():
        n_words, repeated = plain_measures(text)[0], plain_measures(text)[4]
        assert judged[i].base_failed == (n_words < 50 or 100 * repeated > 50 * n_words)
        assert judged[i].kept == (not judged[i].base_failed and scores[i] >= limit)
    assert {r.kept for r in found if not r.base_failed} == {True, False}


def test_telling_words_come_from_ratings(spark):
    # Ratings and texts made up for the test: "grumble" stands only in badly rated texts.
    texts = [(i, f"common words number{i} " + ("Grumble" if i % 4 == 0 else "fine")) for i in range(200)]
    docs = spark.createDataFrame([*texts, (None, "grumble"), (900, None)], "doc_id long, text string").selectExpr("doc_id", "cast(text as binary) as text")
    ratings = spark.createDataFrame([(i, i % 4 != 0) for i in range(200)] + [(900, True), (None, False)], "doc_id long, good boolean")
    assert wl.telling_words(docs, ratings).tolist() == wl.hash_words([b"grumble"]).tolist()
    assert len(wl.telling_words(docs, ratings.limit(0))) == 0


def test_rules_keep_good_and_drop_noisy_texts(spark, data_root):
    found = qr.judged_documents(spark, f"{data_root}/sf0.01")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").where("quality = 0 or toxic = 0")
    rated = found.where("not base_failed").join(labels, "doc_id").groupBy("quality")
    shares = {r.quality: r.share for r in rated.agg(F.avg(F.expr("int(kept)")).alias("share")).collect()}
    assert shares[1] > 0.95 and shares[0] < 0.2


def test_classifier_on_held_out_ratings(spark, data_root):
    tables = f"{data_root}/sf0.1"
    docs, ratings = spark.read.parquet(f"{tables}/documents.parquet"), wl.good_ratings(spark, tables)
    weights = wl.fit_classifier(docs, ratings.where("doc_id % 3 <> 0"))
    found = wl.classify(docs, weights).select("source.doc_id", "score", "kept").join(ratings.where("doc_id % 3 = 0"), "doc_id")
    kept = {r.good: r.share for r in found.groupBy("good").agg(F.avg(F.expr("int(kept)")).alias("share")).collect()}
    assert kept[True] > 0.98 and kept[False] < 0.2


def test_all_documents_vote_and_unrated_ones_train_at_every_size(spark, monkeypatch):
    seen = {}
    estimate, train = wl.estimate_accuracies, wl.train_scorer
    monkeypatch.setattr(wl, "TRAINING_LIMIT", 100)
    monkeypatch.setattr(wl, "estimate_accuracies", lambda p, n: seen.update(patterns=p, counts=n) or estimate(p, n))
    monkeypatch.setattr(wl, "train_scorer", lambda f, o, t: seen.update(features=f, trained=len(t)) or train(f, o, t))
    # Texts made up for the test: every second document is noise, every third one is rated.
    texts = [(i, "# $ % & * | < > " * 5 + "noise" if i % 2 else f"plain words about topic {i}") for i in range(600)]
    docs = spark.createDataFrame([*texts, (None, "no id")], "doc_id long, text string")
    ratings = spark.createDataFrame([(i, i % 2 == 0) for i in range(0, 600, 3)], "doc_id long, good boolean")
    wl.fit_classifier(docs, ratings)
    unrated = seen["patterns"][:, -1] == wl.ABSTAIN
    assert (seen["counts"].sum(), seen["counts"][unrated].sum(), seen["trained"]) == (601, 401, 100)
    noise = wl.hash_words([b"noise"])[0] >> np.uint64(64 - wl.FEATURE_BITS)
    # 100 rated good, 100 rated bad and 200 unrated noisy documents may train.
    assert 60 < (seen["features"] == noise).sum() < 90


def test_accuracies_of_known_labellers():
    rng = np.random.default_rng(1)
    bad = rng.random(20_000) < 0.2
    votes = np.stack([np.where(rng.random(len(bad)) < right, bad, ~bad) for right in (0.9, 0.8, 0.7, 0.95)], 1).astype(int)
    patterns, where, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    posterior, tables = wl.estimate_accuracies(patterns, counts)
    assert ((posterior[where.reshape(-1)] > 0.5) == bad).mean() > 0.95
    assert abs(tables[0, wl.BAD, wl.BAD] - 0.9) < 0.03 and abs(tables[2, wl.GOOD, wl.GOOD] - 0.7) < 0.03


def test_classifier_on_empty_tables_and_null_texts(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    ratings = spark.createDataFrame([], "doc_id long, good boolean")
    weights = wl.fit_classifier(empty, ratings)
    assert wl.classify(empty, weights).collect() == []
    odd = spark.createDataFrame([(None, "a b"), (1, None), (1, ""), (2, "x")], "doc_id long, text string")
    assert wl.classify(odd, wl.fit_classifier(odd, ratings)).where("score is not null").count() == 4


def test_texts_of_trusted_documents_are_found_without_moving_the_others(spark):
    rows = spark.range(2000).selectExpr("id % 1990 as doc_id", "cast(id as string) as text")
    found = qr.documents_of(rows, spark.range(0, 1990, 5).toDF("doc_id"))
    assert sorted(int(r.text) for r in found.collect()) == [*range(0, 1990, 5), 1990, 1995]
    filters = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "mark_bits" in line]
    assert filters
