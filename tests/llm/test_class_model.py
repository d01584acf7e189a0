"""Word counts and base scores by hand; the class model on held-out texts."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flightlens.llm import class_model as cm


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


@pytest.mark.parametrize("classed_from", [1, cm.CLASSED_FROM, 15])
def test_base_score_equals_plain_python(spark, tmp_path, monkeypatch, classed_from):
    monkeypatch.setattr(cm, "CLASSED_FROM", classed_from)
    rng = random.Random(1)
    rows = [(i, rng.choice([None, "", "The the É é", " ".join(rng.choices("abcdefgh", k=9)), f"only{i} a"])) for i in range(60)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in cm.scored_documents(spark, str(tmp_path)).collect()}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in rows}
    counts = Counter(t for i, text in rows if not held[i] for t in tokens(text))
    total = sum(counts.values())
    assert len(found) == len(rows)
    for i, text in rows:
        words = tokens(text)
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in words)
        r = found[i]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held[i], len(words), total)
        assert r.n_known == sum(counts[t] > 0 for t in words)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0


def test_classes_beat_word_counts_on_held_out_texts(spark, data_root):
    found = cm.scored_documents(spark, f"{data_root}/sf0.1").where("held_out")
    row = found.agg(F.sum("score") / F.sum("n_tokens"), F.sum("base_score") / F.sum("n_tokens")).first()
    assert row[0] > row[1] + 0.02


def test_order_of_words_beyond_the_most_frequent_counts(spark):
    # Made up for the test: 20,000 frequent words, and rarer ones of two kinds.
    frequent = spark.range(140_000).selectExpr("id as doc_id", "concat('f', id % 20000) as text")
    kinds = [("the x", 200_000), ("of y", 300_000)]
    ordered = [(first + i, " ".join(f"{kind}{(i * 10 + k) % 40}" for k in range(10))) for kind, first in kinds for i in range(24)]
    probes = [(-1, "the x1 the x3 of y2 of y4"), (-2, "the y2 the y4 of x1 of x3")]
    docs = spark.createDataFrame(ordered + probes, "doc_id long, text string").union(frequent)
    found = {r.doc_id: r for r in cm.score_texts(docs, "doc_id < 0").where("doc_id < 0").collect()}
    assert abs(found[-1].base_score - found[-2].base_score) < 1e-9
    assert found[-1].score > found[-2].score + 0.5


def test_next_word_probabilities_add_up_to_one(spark):
    texts = [(i, " ".join(random.Random(i).choices("abcdef", k=6))) for i in range(30)]
    probes = [(100 + k, w) for k, w in enumerate(["", *"abcdef", "unseen"])]
    docs = spark.createDataFrame(texts + probes, "doc_id long, text string")
    found = {r.doc_id: r for r in cm.score_texts(docs, "doc_id >= 100").collect()}
    ending = {k: 10 ** found[100 + k].score for k in range(8)}
    assert 0 < sum(ending.values()) < 1


def test_no_texts_and_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert cm.score_texts(empty, "false").collect() == []
    row = cm.score_texts(spark.createDataFrame([(None, "a b"), (None, None)], "doc_id long, text string"), "true").first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (4, 0, 0)
