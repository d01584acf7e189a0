"""Fingerprint groups against a plain comparison of all fingerprints."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from flightlens.llm import fingerprint_groups as fg

SCHEMA = "doc_id long, text string, component_id string, fingerprint int"


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    """``{id: smallest id reachable}`` for ``{id: fingerprint}``, by all pairs."""
    group = {i: i for i in prints}
    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    return group


def test_groups_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", " \n", "one", "ONE", "one two", "One\x0btwo three", "one two three", "ß É ab c d"]
    for _ in range(8):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.randrange(100, 900))]
        for _ in range(15):
            copy = list(words)
            copy[rng.randrange(len(copy))] = f"new{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    rows = [(3 * i, t, "x", 1) for i, t in enumerate(texts)]
    found = fg.fingerprint_groups(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    prints = {i: plain_fingerprint(t) for i, t, *_ in rows}
    assert {r.doc_id: r.fingerprint for r in found} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r.doc_id: r.component_id for r in found} == components(prints)
    assert len(set(components(prints).values())) < len(rows) / 2


@pytest.mark.parametrize("cost", [fg.CANDIDATES_PER_PROBE, 0.5, 0.01])
def test_every_choice_of_radii_finds_all_links(spark, monkeypatch, cost):
    """Crowded and lone fingerprints; a dearer candidate moves them to wider radii and midpoints."""
    monkeypatch.setattr(fg, "CANDIDATES_PER_PROBE", cost)
    rng = random.Random(4)
    centres = [rng.getrandbits(64) for _ in range(30)] + [0, 2**64 - 1]
    prints = {rng.getrandbits(64) for _ in range(100)} | set(centres)
    for c in centres:
        for _ in range(40 if c in (0, centres[0]) else 4):
            prints.add(c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 5))))
    signed = {i: p for i, p in enumerate(np.array(sorted(prints), np.uint64).view(np.int64).tolist())}
    table = spark.createDataFrame([(p,) for p in signed.values()], "fingerprint long").repartition(3)
    links = fg.similar_fingerprints(table).collect()
    unsigned = {i: p & (2**64 - 1) for i, p in signed.items()}
    place = {p: i for i, p in signed.items()}
    assert all((r.a & (2**64 - 1) ^ r.b & (2**64 - 1)).bit_count() in (1, 2) for r in links)
    group = {i: i for i in unsigned}
    for r in links:
        a, b = group[place[r.a]], group[place[r.b]]
        group = {k: min(a, b) if g == max(a, b) else g for k, g in group.items()}
    assert group == components(unsigned)


def test_radii_keep_the_pigeonhole_sum():
    rng = np.random.default_rng(1)
    parts = fg.group_bits(rng.random((64, 64)) * 100 + np.diag(np.full(64, 400.0)), 1000)
    assert sorted(b for p in parts for b in p) == list(range(64))
    common = [(np.arange(50), rng.integers(1, 100_000, 50)) for _ in parts]
    radii, dense = fg.Allocation(parts, common, 200_000).choose([rng.integers(0, 100, 500) for _ in parts])
    assert (radii.sum(0) == 3).all() and 0 < dense.sum() < 500


def test_empty_table_null_and_repeated_ids_and_long_text(spark):
    assert fg.fingerprint_groups(spark.createDataFrame([], SCHEMA)).collect() == []
    long = "a b c d e " * 60_000
    rows = [(None, "a b c d", "", 0), (7, "a b c d", "", 0), (7, "other words entirely here", "", 0), (9, "a b c d", "", 0), (1, long, "", 0)]
    found = fg.fingerprint_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in found) == [(-1, -1), (1, 1), (7, 7), (7, 7), (9, 7)]
    assert {r.fingerprint for r in found if r.doc_id == 1} == {f"{plain_fingerprint('a b c d e ' * 60_000):016x}"}
