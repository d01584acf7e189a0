"""Where jobs store their tables and checkpoints, and how they write them.

Jobs write under a *store* folder: the session setting ``spark.flightlens.store``
when present, else ``flightlens`` under ``spark.sql.warehouse.dir``.  On a
cluster both name shared storage.  Lineage cuts and streaming progress go to
the folder the cluster names in ``spark.checkpoint.dir``; only when that is
unset (a laptop session) is a folder under the store used instead.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

STORE_SETTING = "spark.flightlens.store"
CHECKPOINT_SETTING = "spark.checkpoint.dir"
#: Most files that a task may write at the same time.
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 32
#: Rows that a task may have to cache or sort at once.
ROWS_PER_TASK = 1_000_000


def store_root(spark: SparkSession) -> str:
    root = spark.conf.get(STORE_SETTING, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/flightlens"
    return root.rstrip("/")


def checkpoint_base(spark: SparkSession) -> str:
    """The shared checkpoint folder, setting one only where none is named."""
    sc = spark.sparkContext
    base = sc.getConf().get(CHECKPOINT_SETTING, None)
    if not base:
        base = store_root(spark) + "/_checkpoints"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and read it from there.

    Used for small intermediate results that several branches of a plan
    reuse, and for the steps of iterative jobs: the data is computed once,
    survives the loss of executors, and later plans start from it.
    """
    checkpoint_base(df.sparkSession)
    return df.checkpoint(eager=True)


def spread_rows(df: DataFrame, most: int = ROWS_PER_TASK) -> DataFrame:
    """Deal the rows over more tasks where they hold more than ``most`` rows on average.

    Landed lines are packed so densely that one file split can hold millions;
    steps that cache or sort wide rows need smaller shares.
    """
    wanted = -(-df.count() // most)
    return df.repartition(wanted) if wanted > df.rdd.getNumPartitions() else df


def source_tag(*parts: str) -> str:
    """A short stable tag for an input location, so outputs of different
    inputs never share a folder or a streaming checkpoint."""
    return hashlib.sha1("|".join(parts).encode("utf-8")).hexdigest()[:12]


def output_path(spark: SparkSession, name: str, *inputs: str) -> str:
    tag = source_tag(*inputs) if inputs else "default"
    return f"{store_root(spark)}/{name}/{tag}"


def keep_files_open(spark: SparkSession) -> None:
    """Let a task write its rows into several folders at once, as they come.

    Otherwise Spark sorts the whole rows by folder first, which fills the disks
    where a task holds millions of lines.  A limit that the session sets stays,
    and a task that meets more folders than the limit sorts the rest.
    """
    if spark.conf.get(OPEN_FILES_SETTING) == "0":
        spark.conf.set(OPEN_FILES_SETTING, OPEN_FILES)


def write_report(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    **options: str,
) -> None:
    """Store a report or table at ``path`` in ``fmt`` (Parquet, CSV, ...),
    replacing what an earlier run stored there, optionally split into one
    folder per value of ``partition_by`` (for example one per file year)."""
    if partition_by:
        keep_files_open(df.sparkSession)
    writer = df.write.mode("overwrite").format(fmt)
    for key, value in options.items():
        writer = writer.option(key, value)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_back(spark: SparkSession, df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a stored table with the schema and column order it was written with."""
    return spark.read.schema(df.schema).format(fmt).load(path).select(*df.columns)


def store_and_read(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    inputs: tuple[str, ...] = (),
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Write a job's result to the store and return the stored table."""
    path = output_path(spark, name, *inputs)
    write_report(df, path, partition_by=partition_by)
    return read_back(spark, df, path)
