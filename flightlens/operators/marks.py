"""Split rows by whether their key is in a set of keys, without moving the rows.

The hash of each key in the set becomes one bit of a table that is sent to every
task and never holds more than MARK_WORDS words.  A row whose bit is not set has
a key outside the set; the others are few and can be compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.sources.sinks import cut_lineage

_WORD_BITS = 20
MARK_WORDS = 1 << _WORD_BITS


def _word(key: str) -> Column:
    return F.shiftrightunsigned(key, 64 - _WORD_BITS)


def mark_keys(hashes: DataFrame) -> DataFrame:
    """``(mark_word, mark_bits)``: the bit table of the 64-bit hashes in the first column."""
    key = hashes.columns[0]
    bit = F.expr(f"shiftleft(1L, cast(`{key}` & 63 as int))")
    return cut_lineage(hashes.groupBy(_word(key).alias("mark_word")).agg(F.bit_or(bit).alias("mark_bits")))


def split_by_marks(rows: DataFrame, marks: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split into (rows whose hash ``key`` is surely not marked, all others)."""
    at = F.getbit("mark_bits", F.col(key).bitwiseAND(63).cast("int")) == 1
    marked = (_word(key) == F.col("mark_word")) & at
    table = F.broadcast(marks)
    return rows.join(table, marked, "left_anti"), rows.join(table, marked, "left_semi")
