"""Lines are split by repeated keys without being shuffled."""

from __future__ import annotations

from pyspark.sql import functions as F

from flightlens.operators import cleaning
from flightlens.operators.marks import mark_keys, split_by_marks


def _exchanged_columns(df) -> str:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "\n".join(line for line in plan.splitlines() if "Exchange hashpartitioning" in line)


def test_split_is_complete_and_holds_every_marked_key(spark):
    rows = spark.range(5000).select("id", F.xxhash64("id").alias("key"))
    marks = mark_keys(rows.where("id % 7 = 0").select("key"))
    others, likely = split_by_marks(rows, marks, "key")
    assert others.where("id % 7 = 0").count() == 0
    assert others.count() + likely.count() == 5000
    assert likely.count() < 800


def test_lines_sent_once_are_never_shuffled(spark):
    lines = spark.range(3000).select(
        (F.col("id") % 2990).cast("string").alias("code"), F.when(F.col("id") % 2 == 0, "x").alias("gap")
    )
    single, shared = cleaning.split_by_repeats(lines, ["code"])
    assert _exchanged_columns(single) == ""
    assert _exchanged_columns(shared) == ""
    assert single.count() == 2980 and shared.count() == 20
    assert cleaning.dedupe_lines(lines).count() == 2990


def test_without_repeats_all_lines_stay(spark):
    lines = spark.range(10).select(F.col("id").cast("string").alias("code"))
    assert sorted(r.code for r in cleaning.dedupe_lines(lines).collect()) == [str(i) for i in range(10)]
    assert cleaning.dedupe_lines(lines.limit(0)).count() == 0
