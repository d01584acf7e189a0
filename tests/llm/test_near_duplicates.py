"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightlens.llm import near_duplicates as nd
from flightlens.llm.components import connected_components

SCHEMA = "doc_id long, text string, component_id string"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = {i: shingles(t) for i, t, *_ in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def edited(words, changes, rng):
    out = list(words)
    for _ in range(changes):
        out[rng.randrange(len(out))] = f"new{rng.randrange(10**6)}"
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)] + ["été", "Straße", "ABC"]
    texts = [None, "", " \n\t ", "one", "ONE", "one two", "one two three four five", "One\x0btwo three\x0cfour five"]
    for _ in range(12):
        words = rng.choices(vocabulary, k=rng.randrange(6, 400))
        texts += [" ".join(edited(words, rng.randrange(0, 1 + len(words) // 20), rng)) for _ in range(12)]
    rng.shuffle(texts)
    return [(3 * i, t, "x") for i, t in enumerate(texts)]


@pytest.mark.parametrize("block", [nd.BLOCK_SHINGLES, 700])
def test_groups_equal_brute_force(spark, rows, monkeypatch, block):
    monkeypatch.setattr(nd, "BLOCK_SHINGLES", block)
    found = nd.near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == brute_force(rows)
    assert len(found) == len(rows)


def test_empty_table_and_null_or_repeated_ids(spark):
    assert nd.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(None, "a b c d e f", ""), (4, "a b c d e f", ""), (4, "a b c d e f", ""), (2, "a b c d e f", "")]
    found = nd.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1, r.kept) for r in found) == [
        (-1, -1, True), (2, 2, True), (4, 2, False), (4, 2, False),
    ]


def test_estimate_is_close_to_the_similarity():
    both, left, right = (np.unique(nd.mix(np.arange(a, b, dtype=np.uint64))) for a, b in ((1, 6000), (10**6, 10**6 + 1000), (10**7, 10**7 + 1500)))
    a, b = np.concatenate([both, left]), np.concatenate([both, right])
    registers = nd.sketch(np.concatenate([a, b]), np.array([len(a), len(b)]))
    assert abs(nd.estimate(registers[0], len(a), registers[1:], np.array([len(b)]))[0] - 5999 / 8499) < 0.15


def test_components_of_a_long_chain(spark):
    order = list(range(200))
    random.Random(1).shuffle(order)
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(1000, 1001), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(200)}, 1000: 1000, 1001: 1000}
    assert connected_components(links.where(F.lit(False))).count() == 0
