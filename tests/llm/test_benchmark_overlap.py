"""Contamination against a direct search, and proximity matches."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from flightlens.llm import benchmark_overlap as bo


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(docs, items):
    out = {}
    for i, text, _ in docs:
        w, hit, found = words(text), set(), set()
        for item, other in items:
            b = words(other)
            size = min(13, len(b))
            for k in range(len(b) - size + 1) if b else ():
                for at in range(len(w) - size + 1):
                    if w[at : at + size] == b[k : k + size]:
                        hit |= set(range(at, at + size))
                        found.add(str(item))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out[i] = (len(w), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(w))
    return out


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(30)] + ["Été", "x9", "Ünder"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([13, 14, 25, 40])))) for i in range(12)]
    items += [(90, "Rare"), (91, "two, WORDS"), (92, None), (93, "..."), (94, items[0][1]), (95, "w1 w2 w3"), (96, "never seen here")]
    docs = [(0, None, 1), (1, "", 1), (2, "rare", 1), (3, "a two--words b", 1), (4, " , ", 1), (5, "rare " * 5, 1)]
    for i in range(6, 80):
        text = rng.choices(vocabulary, k=rng.randrange(0, 200))
        for _ in range(rng.randrange(0, 3)):
            passage = items[rng.randrange(12)][1].upper().split()
            cut = rng.randrange(0, 6)
            text[rng.randrange(len(text) + 1) : 0] = passage[cut:]
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(text), 1))
    return docs, items


@pytest.mark.parametrize("phrases_per_pass", [bo.PHRASES_PER_PASS, 60])
def test_hits_equal_brute_force(spark, tables, tmp_path, monkeypatch, phrases_per_pass):
    monkeypatch.setattr(bo, "PHRASES_PER_PASS", phrases_per_pass)
    docs, items = tables
    spark.createDataFrame(docs, "doc_id long, text string, start int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = bo.contaminated_documents(spark, str(tmp_path)).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == brute_force(docs, items)


def test_empty_tables(spark, tables):
    docs = spark.createDataFrame(tables[0], "doc_id long, text string, start int")
    items = spark.createDataFrame(tables[1], "item_id long, text string")
    assert bo.benchmark_matches(docs.limit(0), items).collect() == []
    clean = bo.benchmark_matches(docs, items.limit(0), carry=["text"])
    assert clean.count() == len(tables[0]) and clean.where("contaminated or n_hit > 0").count() == 0


def test_documents_without_an_id(spark):
    docs = spark.createDataFrame([(None, "two words"), (None, "other text"), (1, "two words")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "two words")], "item_id long, text string")
    found = bo.benchmark_matches(docs, items, carry=["text"]).select("doc_id", "source.text", "n_hit", "contaminated").collect()
    assert {tuple(r) for r in found} == {(None, "two words", 2, True), (None, "other text", 0, False), (1, "two words", 2, True)}


def test_terms_near_each_other(spark):
    docs = spark.createDataFrame([(1, "a x x b x a"), (2, "b a"), (3, "a x x x x x b"), (4, None)], "doc_id long, text string")
    pairs = spark.createDataFrame([("a", "b"), ("a", "a")], "first string, second string")
    found = {tuple(r) for r in bo.nearby_terms(docs, pairs, 3).collect()}
    assert found == {(1, "a", "b", 0, 3), (1, "a", "b", 5, 3), (2, "a", "b", 1, 0)}
