"""Removed passages against a direct search for every 13-word phrase."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from flightlens.llm import repeated_passages as rp

SCHEMA = "doc_id long, text string, start string"


def brute_force(rows):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t, _ in rows}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k : k + 13]), i)
    out = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(13)}
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    vocabulary = [f"v{i}" for i in range(60)] + ["é", "Ünder"]
    passages = [rng.choices(vocabulary, k=n) for n in (12, 13, 14, 30, 80, 200)]
    texts = [None, "", "\n ", "short text", " ".join(passages[2]), " ".join(passages[2])]
    for _ in range(120):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            passage = rng.choice(passages)
            cut = rng.randrange(len(passage))
            parts += rng.choices(vocabulary, k=rng.randrange(0, 40)) + (passage[cut:] if rng.random() < 0.3 else passage)
        texts.append(rng.choice([" ", "\n", "  "]).join(parts))
    rng.shuffle(texts)
    return [(5 * i, t, "x") for i, t in enumerate(texts)]


def test_removed_words_equal_brute_force(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(6)
    found = rp.remove_repeated_passages(docs, carry=["text", "start"]).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == brute_force(rows)
    assert {r.doc_id: r.source.text for r in found} == {i: t for i, t, _ in rows}


def test_marks_carried_between_batches(spark, rows):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        found = rp.remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == brute_force(rows)


def test_empty_table_null_ids_and_digest(spark, tmp_path):
    assert rp.remove_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []
    text = " ".join(f"a{i}" for i in range(20))
    found = rp.remove_repeated_passages(spark.createDataFrame([(None, text, ""), (1, text, ""), (2, text, "")], SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in found) == [(0, 0), (1, 0), (2, 20)]
    spark.createDataFrame([(1, text, "")], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    row = rp.without_repeated_passages(spark, str(tmp_path)).first()
    assert row.kept_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_phrases_of_one_anchor_are_told_apart_by_all_bits():
    """Two phrases whose marks differ in the lowest bit only, then two equal ones; ids may be negative."""
    marks = np.array([(7 << 32) + 1, (7 << 32) + 2, 99, 99], np.uint64)
    docs = np.array([1, 2, -5, 3])
    rows = rp._rows(np.full(4, 11, np.uint64), docs, np.array([4, 5, 6, 8]), marks, np.arange(4)).sort_by([("phrases", "ascending")])
    found = pa.Table.from_batches(rp._factors(iter([rows.slice(0, 2), rows.slice(2)]))).to_pylist()
    assert found == [{"doc_id": 3, "start": 8, "phrases": 1}]


def test_texts_without_repeats_are_not_shuffled(spark):
    text = " ".join(f"a{i}" for i in range(20))
    docs = spark.createDataFrame([(1, text, ""), (2, text, ""), (3, "other words", "")], SCHEMA)
    kept = rp.remove_repeated_passages(docs)
    whole, cut = kept._jdf.queryExecution().sparkPlan().toString().split("LeftSemi")[0], kept.collect()
    assert "LeftAnti" in whole and sorted((r.doc_id, r.n_removed) for r in cut) == [(1, 0), (2, 20), (3, 0)]
