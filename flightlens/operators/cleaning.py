"""Projection, filtering, de-duplication and validation of flight lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.functions.parsing import is_missing, is_numeral, parse_double
from flightlens.operators.marks import mark_keys, split_by_marks
from flightlens.sources.landing import KEPT_COLUMNS, RAW_COLUMNS, UNUSED_COLUMNS

# Fields that identify one flight across deliveries of the same file.
FLIGHT_KEY = [
    "source_file", "Year", "Month", "DayofMonth", "UniqueCarrier", "FlightNum",
    "CRSDepTime", "Origin", "Dest",
]

# Columns whose text must read as a number; the last two must also be 0 or 1.
CHECKED_COLUMNS = ["Year", "FlightNum", "ArrDelay", "DepDelay", "Distance", "Cancelled", "Diverted"]
FLAG_COLUMNS = ["Cancelled", "Diverted"]


def drop_columns(df: DataFrame, cols: Sequence[str] = UNUSED_COLUMNS) -> DataFrame:
    """Remove the named columns; names missing from ``df`` are ignored."""
    return df.drop(*cols)


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Project onto ``cols`` in order.  Names match case-insensitively and a
    repeated name yields the column twice."""
    by_lower = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(by_lower.get(c.lower(), c)).alias(by_lower.get(c.lower(), c)) for c in cols])


def filter_flag(df: DataFrame, col: str = "Diverted") -> DataFrame:
    """Keep rows whose parsed flag equals 1; null never matches."""
    return df.where(F.col(col) == 1)


def drop_null_subset(df: DataFrame, cols: Sequence[str] = ("ArrDelay",)) -> DataFrame:
    """Drop rows with a null in any of ``cols``.  NaN is a value and stays."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def drop_null_rows(df: DataFrame, cols: Sequence[str] = KEPT_COLUMNS) -> DataFrame:
    """The drop-null clean-up: rows with a null in any kept column go.

    Run it after the unused columns are dropped, or a sparse column such as
    CancellationCode would empty the table.  ``isNotNull`` rather than
    ``dropna`` keeps NaN values, which are present, not missing.
    """
    return drop_null_subset(df, [c for c in cols if c in df.columns])


def dedupe_lines(raw: DataFrame) -> DataFrame:
    """One row per distinct landed line over all columns; null equals null.

    Only lines that may occur again are shuffled and compared.
    """
    single, shared = split_by_repeats(raw, raw.columns)
    return single.unionByName(shared.dropDuplicates())


def split_by_repeats(raw: DataFrame, key: Sequence[str] = FLIGHT_KEY) -> tuple[DataFrame, DataFrame]:
    """Split lines into (lines whose flight key occurs once, all others).

    Few flights are ever sent again, so work on versions and repeats needs only
    the second part.  Keys are counted by a 64-bit hash, and the repeated ones
    are marked in a table of bounded size, so the lines themselves stay where
    they are.  A line whose mark another key has set just lands in the second
    part, which is compared in full later.
    """
    marked = raw.withColumn("_key", F.xxhash64(*[F.col(c) for c in key]))
    repeated = mark_keys(marked.groupBy("_key").count().where("count > 1").select("_key"))
    single, shared = split_by_marks(marked, repeated, "_key")
    return single.drop("_key"), shared.drop("_key")


def newest_lines(lines: DataFrame, key: Sequence[str] = FLIGHT_KEY) -> DataFrame:
    """The distinct lines of each flight key's latest delivery.

    The newest delivery per key is found by an aggregate (combined map-side, so
    a key holding many lines costs nothing extra), then the lines are kept by a
    semi join.  Keys and timestamps compare null-safe, so lines read without a
    delivery time are kept unless a timed delivery replaces them.
    """
    newest = lines.groupBy(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(key)]).agg(
        F.max("ingest_ts").alias("_newest")
    )
    cond = [lines[c].eqNullSafe(newest[f"_k{i}"]) for i, c in enumerate(key)]
    cond.append(lines["ingest_ts"].eqNullSafe(newest["_newest"]))
    return lines.join(newest, cond, "left_semi").dropDuplicates()


def latest_versions(raw: DataFrame, key: Sequence[str] = FLIGHT_KEY) -> DataFrame:
    """Keep, per flight key, only the lines of the latest delivery.

    Lines sharing the key and the greatest ``ingest_ts`` all stay, with exact
    repeats collapsed.  Lines whose key occurs once pass through untouched;
    only the others are compared and shuffled.
    """
    single, shared = split_by_repeats(raw, key)
    return single.unionByName(newest_lines(shared, key))


def bad_column_names(cols: Sequence[str] = CHECKED_COLUMNS) -> Column:
    """The checked columns whose present text fails the number or flag rule."""
    failures = []
    for c in cols:
        checked = ~is_missing(c)
        fails = ~is_numeral(c)
        if c in FLAG_COLUMNS:
            d = parse_double(c)
            fails = fails | ~F.coalesce(d.isin(0.0, 1.0), F.lit(False))
        failures.append(F.when(checked & fails, F.lit(c)))
    return F.filter(F.array(*failures), lambda x: x.isNotNull())


def split_bad_rows(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed lines into (good lines, quarantined lines with reasons)."""
    flagged = raw.withColumn("bad_columns", bad_column_names())
    bad = flagged.where(F.size("bad_columns") > 0)
    good = flagged.where(F.size("bad_columns") == 0).drop("bad_columns")
    return good, bad.select(*[c for c in raw.columns], "bad_columns")


def raw_projection(df: DataFrame) -> DataFrame:
    """The landed columns in file order."""
    return df.select(*RAW_COLUMNS)
