"""Tasks that cache or sort rows get a bounded share of them."""

from __future__ import annotations

from flightlens.sources.sinks import spread_rows


def test_crowded_tasks_are_split_and_others_left_alone(spark):
    rows = spark.range(0, 1000, numPartitions=2)
    spread = spread_rows(rows, 100)
    assert spread.rdd.getNumPartitions() == 10
    assert max(spread.rdd.glom().map(len).collect()) <= 110
    assert sorted(r.id for r in spread.collect()) == list(range(1000))
    assert spread_rows(rows, 500) is rows
