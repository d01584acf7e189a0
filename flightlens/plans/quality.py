"""Missing-value, NaN, junk and flag reports over the landed text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlens.operators import cleaning, quality
from flightlens.plans.sql_rules import date, finite, flag, is_number, missing, period, with_flights
from flightlens.sources import landing
from flightlens.sources.sinks import output_path, store_and_read, write_report


def null_values_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing fields per year and kept column, stored partitioned by year."""
    raw = cleaning.drop_columns(landing.read_ontime_rows(spark, tables_dir))
    return store_and_read(spark, quality.null_profile(raw), "null_values_report", (tables_dir,), ["period"])


def null_count_vs_total(spark: SparkSession, tables_dir: str, col: str = "ArrDelay") -> DataFrame:
    """One column's missing count beside the line count, per year."""
    return quality.null_count_vs_total(landing.read_ontime_rows(spark, tables_dir), col)


def nan_profile(spark: SparkSession, tables_dir: str, period_filter: int | None = None) -> DataFrame:
    """NaN spellings per kept column, over all years or one."""
    return quality.nan_profile(landing.read_ontime_rows(spark, tables_dir), period_filter)


def column_head(
    spark: SparkSession, tables_dir: str, col: str = "ArrDelay", period_value: int = 1995, n: int = 5000
) -> DataFrame:
    """The first n values of a column in one year, ascending, nulls last."""
    return quality.column_head(landing.read_typed_flights(spark, tables_dir), col, period_value, n)


def junk_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Present numeric fields that do not read as numbers, per year and column."""
    return quality.junk_value_profile(landing.read_ontime_rows(spark, tables_dir))


def flag_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw spellings of the two flags with line counts per year."""
    return quality.flag_value_counts(landing.read_ontime_rows(spark, tables_dir))


def late_rows_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines filed under a year other than their flight year."""
    return quality.late_rows_by_period(landing.read_typed_flights(spark, tables_dir))


def cross_field_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines checked and failed per file year and cross-field rule; the failing
    lines are stored with the names of the rules they break."""
    judged = quality.judged_lines(landing.read_ontime_rows(spark, tables_dir))
    write_report(quality.contradictory_lines(judged), output_path(spark, "contradictory_lines", tables_dir))
    return quality.cross_field_audit(judged)


_KEPT = ["Year", "FlightNum", "ArrDelay", "DepDelay", "Origin", "Dest", "Distance", "Cancelled", "Diverted"]
_NUMERIC = ["Year", "FlightNum", "ArrDelay", "DepDelay", "Distance", "Cancelled", "Diverted"]


def _per_period_profile(cols: list[str], test, value: str) -> str:
    parts = [
        f"SELECT {period()} AS period, '{c}' AS column_name, "
        f"count(*) FILTER (WHERE {test(chr(34) + c + chr(34))})::BIGINT AS {value} "
        f"FROM ontime_rows GROUP BY 1"
        for c in cols
    ]
    return "\nUNION ALL\n".join(parts)


NULL_VALUES_REPORT_SQL = _per_period_profile(_KEPT, missing, "null_count")
JUNK_VALUE_PROFILE_SQL = _per_period_profile(
    _NUMERIC, lambda c: f"NOT {missing(c)} AND NOT {is_number(c)}", "junk_count"
)
NULL_COUNT_VS_TOTAL_SQL = (
    f"SELECT {period()} AS period, count(*) FILTER (WHERE {missing('ArrDelay')})::BIGINT AS null_count, "
    "count(*)::BIGINT AS row_count FROM ontime_rows GROUP BY 1"
)
NAN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE lower(trim(\"{c}\", ' ')) = 'nan')::BIGINT AS nan_count "
    "FROM ontime_rows"
    for c in _KEPT
)
COLUMN_HEAD_SQL = with_flights(
    "SELECT ArrDelay FROM flights WHERE period = 1995 ORDER BY ArrDelay ASC NULLS LAST LIMIT 5000"
)
FLAG_VALUE_COUNTS_SQL = f"""
SELECT {period()} AS period, 'Cancelled' AS column_name, Cancelled AS raw_value, count(*)::BIGINT AS lines
FROM ontime_rows GROUP BY 1, 3
UNION ALL
SELECT {period()} AS period, 'Diverted' AS column_name, Diverted AS raw_value, count(*)::BIGINT AS lines
FROM ontime_rows GROUP BY 1, 3
"""
LATE_ROWS_BY_PERIOD_SQL = with_flights(
    'SELECT period, "Year", count(*)::BIGINT AS lines FROM flights '
    'WHERE "Year" IS NOT NULL AND "Year" <> period GROUP BY period, "Year"'
)


def _audit(rule: str, fields: list[str], breaks: str, applies: str | None = None) -> str:
    applies = applies or " AND ".join(f"{finite(chr(34) + c + chr(34))} IS NOT NULL" for c in fields)
    return (
        f"SELECT {period()} AS period, '{rule}' AS rule, count(*) FILTER (WHERE {applies})::BIGINT AS checked, "
        f"count(*) FILTER (WHERE {applies} AND {breaks})::BIGINT AS failed FROM ontime_rows GROUP BY 1"
    )


CROSS_FIELD_AUDIT_SQL = "\nUNION ALL\n".join(
    [
        _audit(
            "weekday", ["Year", "Month", "DayofMonth", "DayOfWeek"],
            f"coalesce(isodow({date()})::DOUBLE <> {finite('DayOfWeek')}, true)",
        ),
        _audit(
            "elapsed", ["ArrDelay", "DepDelay", "ActualElapsedTime", "CRSElapsedTime"],
            f"abs({finite('ArrDelay')} - {finite('DepDelay')} - {finite('ActualElapsedTime')} + {finite('CRSElapsedTime')}) > 0.5",
        ),
        _audit(
            "air", ["ActualElapsedTime", "TaxiOut", "AirTime", "TaxiIn"],
            f"abs({finite('ActualElapsedTime')} - {finite('TaxiOut')} - {finite('AirTime')} - {finite('TaxiIn')}) > 0.5",
        ),
        _audit(
            "causes", ["ArrDelay", "CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay"],
            f"abs({finite('ArrDelay')} - {finite('CarrierDelay')} - {finite('WeatherDelay')} - {finite('NASDelay')} "
            f"- {finite('SecurityDelay')} - {finite('LateAircraftDelay')}) > 0.5",
        ),
        _audit("cancelled", [], f"{finite('ArrTime')} IS NOT NULL", f"{flag('Cancelled')} = 1"),
    ]
)
