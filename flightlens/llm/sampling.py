"""A bounded sample that any run on the same rows repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hash_sample(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """The ``size`` rows with the smallest hash of ``keys``, or all if fewer.

    Rows whose hash is too large to be among them are dropped where they are
    read, so what tasks send on stays near ``size`` however many tasks there are.
    Should very many rows share one key, the sample may hold fewer rows.
    """
    mark, total = F.xxhash64(*keys), rows.count()
    share = (1.5 * size + 100) / max(1, total)
    if share < 1:
        rows = rows.where(mark < int(2.0**64 * share) - 2**63)
    return rows.orderBy(mark, *keys).limit(size)
