"""Mined negatives against all inner products of a small table."""

from __future__ import annotations

import math

import numpy as np
import pytest

from flightlens.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def brute_force(rows, every):
    usable = []
    for i, v, label, _ in rows:
        if i is not None and label is not None and v and len(v) == len(rows[0][1]) and all(c is not None and math.isfinite(c) for c in v):
            usable.append((i, label, [math.floor(256 * c) for c in np.array(v, np.float32).tolist()]))
    out = []
    for a, (anchor, label, x) in enumerate(usable):
        if anchor % every:
            continue
        scored = sorted((-sum(p * q for p, q in zip(x, y)), i, other) for k, (i, other, y) in enumerate(usable) if k != a)
        for ps, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 50 * -ps <= 100 * -s[0] <= 95 * -ps][:3]
            out += [(anchor, positive, k + 1, s[1], -ps, -s[0]) for k, s in enumerate(fits)]
    return sorted(out)


@pytest.mark.parametrize("tile,page", [(hn.SMALL_TILE, hn.PAGE_ROWS), (60, 7)])
def test_same_rows_as_all_inner_products(spark, monkeypatch, tile, page):
    """One common vector holds a third of the rows, as a hot key would."""
    monkeypatch.setattr(hn, "SMALL_TILE", tile)
    monkeypatch.setattr(hn, "PAGE_ROWS", page)
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((6, 8))
    vectors = centres[rng.integers(0, 6, 500)] + 0.4 * rng.standard_normal((500, 8))
    vectors[::3] = vectors[0]
    rows = [(int(i), v.tolist(), int(rng.integers(0, 4)), "x") for i, v in zip(rng.permutation(500), vectors)]
    odd = [None, [], [None] * 8, [math.nan] * 8, [1.0] * 9, [math.inf] * 8]
    rows += [(1000 + 10 * k, v, 1, "x") for k, v in enumerate(odd)] + [(None, rows[1][1], 1, "x"), (2000, rows[1][1], None, "x")]
    found = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), "vec_id % 10 = 0")
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 10)


def test_large_components_stay_exact(spark):
    rng = np.random.default_rng(6)
    rows = [(i, (1e5 * rng.random(4)).tolist(), i % 2, "") for i in range(60)]
    found = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), "vec_id % 5 = 0")
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 5)


def test_empty_tables_and_lone_labels(spark):
    for rows in ([], [(0, None, 1, "")], [(0, [1.0, 0.0], 1, ""), (1, [1.0, 0.0], 2, "")]):
        assert hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), "true").collect() == []
    repeated = [(0, [1.0, 0.0], 1, ""), (0, [1.0, 0.0], 1, ""), (5, [0.75, 0.0], 2, "")]
    found = hn.hard_negatives(spark.createDataFrame(repeated, SCHEMA), "vec_id = 0").collect()
    assert [tuple(r) for r in found] == [(0, 0, 1, 5, 65536, 49152)] * 2
