"""Missing-value, NaN, junk and flag profiles of the landed lines.

Profiles read the raw text, because parsing would hide what is wrong with a
field.  Each profile is a single grouped aggregate with one ``count_if`` per
column, unpivoted afterwards, so the whole table is read once whatever the
number of columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.functions.parsing import date_of, is_missing, is_nan_text, is_numeral, parse_flag, period_of
from flightlens.sources.landing import KEPT_COLUMNS, computed_once, with_numbers

NUMERIC_COLUMNS = ["Year", "FlightNum", "ArrDelay", "DepDelay", "Distance", "Cancelled", "Diverted"]


def _long_profile(df: DataFrame, keys: Sequence[str], cols: Sequence[str], test, value_name: str) -> DataFrame:
    """Count rows passing ``test(col)`` per key group and column, as long rows."""
    wide = df.groupBy(*keys).agg(*[F.count_if(test(c)).alias(f"_{i}") for i, c in enumerate(cols)])
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"_{i}").cast("bigint").alias(value_name)) for i, c in enumerate(cols)]
    )
    return wide.select(*keys, F.inline(pairs))


def _resolve(df: DataFrame, name: str) -> str:
    by_lower = {c.lower(): c for c in df.columns}
    return by_lower.get(name.lower(), name)


def null_profile(raw: DataFrame, cols: Sequence[str] = KEPT_COLUMNS) -> DataFrame:
    """Missing fields (null or the text NA) per file year and column, zeros included."""
    lines = raw.withColumn("period", period_of("source_file"))
    return _long_profile(lines, ["period"], cols, is_missing, "null_count")


def null_count_vs_total(raw: DataFrame, col: str = "ArrDelay") -> DataFrame:
    """One column's missing-value count beside the line count, per file year."""
    c = _resolve(raw, col)
    return (
        raw.withColumn("period", period_of("source_file"))
        .groupBy("period")
        .agg(F.count_if(is_missing(c)).alias("null_count"), F.count(F.lit(1)).alias("row_count"))
    )


def nan_profile(raw: DataFrame, period: int | None = None, cols: Sequence[str] = KEPT_COLUMNS) -> DataFrame:
    """NaN spellings per column over all years, or one file year.

    Airport codes and other text are simply not NaN; nothing is cast.
    """
    lines = raw
    if period is not None:
        lines = lines.where(period_of("source_file") == F.lit(int(period)))
    wide = lines.agg(*[F.count_if(is_nan_text(c)).alias(f"_{i}") for i, c in enumerate(cols)])
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"_{i}").cast("bigint").alias("nan_count")) for i, c in enumerate(cols)]
    )
    return wide.select(F.inline(pairs))


def _is_junk(c: str) -> Column:
    return ~is_missing(c) & ~is_numeral(c)


def junk_value_profile(raw: DataFrame, cols: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Present numeric fields that do not read as numbers, per year and column."""
    lines = raw.withColumn("period", period_of("source_file"))
    return _long_profile(lines, ["period"], cols, _is_junk, "junk_count")


def flag_value_counts(raw: DataFrame, cols: Sequence[str] = ("Cancelled", "Diverted")) -> DataFrame:
    """Every raw spelling of each flag with its line count per year.

    The flags are stacked into (column_name, raw_value) pairs before one
    grouped count, so the table is scanned once for all flags.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in cols])
    stacked = raw.select(period_of("source_file").alias("period"), F.inline(pairs))
    return stacked.groupBy("period", "column_name", "raw_value").agg(F.count(F.lit(1)).alias("lines"))


def late_rows_by_period(flights: DataFrame) -> DataFrame:
    """Lines whose flight Year differs from the year of the file they came in."""
    return (
        flights.where(F.col("Year").isNotNull() & (F.col("Year") != F.col("period")))
        .groupBy("period", "Year")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def column_head(
    flights: DataFrame,
    col: str = "ArrDelay",
    period: int = 1995,
    n: int = 5000,
    order_by: str | None = None,
) -> DataFrame:
    """The first ``n`` values of one column in one file year.

    Ordered by ``order_by`` (default: the column itself) ascending with nulls
    last.  The period filter prunes the scan, and ordering plus limit becomes
    a top-n per task, so only ``n`` rows per task are shuffled.
    """
    c = _resolve(flights, col)
    key = F.col(_resolve(flights, order_by)) if order_by else F.col(c)
    return flights.where(F.col("period") == F.lit(int(period))).orderBy(key.asc_nulls_last()).limit(int(n)).select(c)


def landing_file_manifest(raw: DataFrame) -> DataFrame:
    """Per landed file: lines, deliveries and first and last landing times."""
    return raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("ingest_ts").alias("deliveries"),
        F.min("ingest_ts").alias("first_landed"),
        F.max("ingest_ts").alias("last_landed"),
    ).select(
        "source_file", period_of("source_file").alias("period"), "lines", "deliveries", "first_landed", "last_landed"
    )


# Fields that must add up, as (rule, left side, right side); a minus takes a field away.
SUM_RULES = [
    ("elapsed", ["ArrDelay", "-DepDelay"], ["ActualElapsedTime", "-CRSElapsedTime"]),
    ("air", ["ActualElapsedTime"], ["TaxiOut", "AirTime", "TaxiIn"]),
    ("causes", ["ArrDelay"], ["CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay"]),
]
ROUNDING_MINUTES = 0.5


def field_rules() -> dict[str, tuple[Column, Column]]:
    """Per rule, which lines it applies to and which of those break it.

    The columns named ``n_<field>`` hold the finite numbers of the fields.
    """
    date = date_of("n_Year", "n_Month", "n_DayofMonth")
    right_day = F.coalesce((F.weekday(date) + 1).cast("double") == F.col("n_DayOfWeek"), F.lit(False))
    rules = {"weekday": (_all_present(["Year", "Month", "DayofMonth", "DayOfWeek"]), ~right_day)}
    for name, left, right in SUM_RULES:
        rules[name] = (_all_present(left + right), F.abs(_added(left) - _added(right)) > ROUNDING_MINUTES)
    rules["cancelled"] = (F.coalesce(parse_flag("Cancelled") == 1, F.lit(False)), F.col("n_ArrTime").isNotNull())
    return rules


AUDITED_FIELDS = sorted(
    {"Year", "Month", "DayofMonth", "DayOfWeek", "ArrTime"} | {c.lstrip("-") for _, left, right in SUM_RULES for c in left + right}
)


def _all_present(fields: Sequence[str]) -> Column:
    return reduce(and_, [F.col(f"n_{c.lstrip('-')}").isNotNull() for c in fields])


def _added(fields: Sequence[str]) -> Column:
    return reduce(add, [-F.col(f"n_{c[1:]}") if c[0] == "-" else F.col(f"n_{c}") for c in fields])


def judged_lines(raw: DataFrame) -> DataFrame:
    """Landed lines plus ``rules``: per rule its name, whether it applies to the
    line (``checked``) and whether the line breaks it (``failed``)."""
    verdicts = [
        F.struct(F.lit(name).alias("rule"), applies.alias("checked"), (applies & breaks).alias("failed"))
        for name, (applies, breaks) in field_rules().items()
    ]
    judged = computed_once(with_numbers(raw, AUDITED_FIELDS), {"rules": F.array(*verdicts)})
    return judged.select(*raw.columns, "rules")


def contradictory_lines(judged: DataFrame) -> DataFrame:
    """The lines that break a rule, with ``broken_rules``, the names of those rules."""
    broken = F.transform(F.filter("rules", lambda r: r["failed"]), lambda r: r["rule"])
    return judged.where(F.exists("rules", lambda r: r["failed"])).withColumn("broken_rules", broken).drop("rules")


def cross_field_audit(judged: DataFrame) -> DataFrame:
    """Per file year and rule, the lines checked and failed; zeros included."""
    each = judged.select(period_of("source_file").alias("period"), F.inline("rules"))
    return each.groupBy("period", "rule").agg(F.count_if("checked").alias("checked"), F.count_if("failed").alias("failed"))
