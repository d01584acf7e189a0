"""Several tables published together, so that readers see all of a new version or none.

A store has two slots.  A run fills the slot that no reader uses, then appends
one line to the store's publication log; that single small file switches all
tables at once.  A run that stops earlier leaves the log, and so the readers,
as they were, and the next run fills the same slot again.  One writer at a time.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

SLOTS = ("a", "b")
LOG_SCHEMA = "number long, slot string, mark string"


def last_publication(spark: SparkSession, root: str) -> Row | None:
    """The latest line of the publication log: its number, slot and content mark."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{root}/published").orderBy(F.desc("number")).first()
    except AnalysisException:
        return None


def free_slot(spark: SparkSession, root: str) -> str:
    """Folder of the slot that the next version may fill."""
    last = last_publication(spark, root)
    return f"{root}/{SLOTS[0] if last is None or last.slot == SLOTS[1] else SLOTS[1]}"


def publish(spark: SparkSession, root: str, slot: str, mark: str) -> None:
    """Make the tables in ``slot`` the current version; ``mark`` tells what they were built from."""
    last = last_publication(spark, root)
    line = (1 if last is None else last.number + 1, slot.rsplit("/", 1)[-1], mark)
    spark.createDataFrame([line], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/published")


def read_current(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One table of the current version."""
    last = last_publication(spark, root)
    if last is None:
        raise FileNotFoundError(f"nothing has been published at {root}")
    return spark.read.parquet(f"{root}/{last.slot}/{table}")


def content_mark(rows: DataFrame) -> str:
    """A mark of all rows that doesn't depend on their order or partitions."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in rows.columns]
    line = rows.select(F.xxhash64(*fields).alias("h"))
    found = line.agg(F.count("h"), F.expr("bit_xor(h)"), F.sum(F.col("h").cast("decimal(38,0)"))).first()
    return "/".join(map(str, found))
