"""Load, clean and correct the landed flight lines; load the airport lookup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.functions.parsing import period_of
from flightlens.operators import cleaning, quality
from flightlens.plans.sql_rules import RAW_COLUMN_LIST, TYPED_FLIGHTS_SQL, is_number, missing, number, with_flights
from flightlens.sources import landing
from flightlens.sources.sinks import output_path, spread_rows, store_and_read, write_report


def ingest_flight_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed flights, stored partitioned by file year, replacing the last load."""
    flights = landing.read_typed_flights(spark, tables_dir)
    return store_and_read(spark, flights, "flights", (tables_dir,), partition_by=["period"])


INGEST_FLIGHT_FILES_SQL = TYPED_FLIGHTS_SQL


def ingest_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The airport dimension (code and state, copied exactly), replacing the last load."""
    airports = landing.airport_states(landing.read_airports(spark, tables_dir))
    return store_and_read(spark, airports, "airports", (tables_dir,))


INGEST_AIRPORTS_SQL = "SELECT iata, state FROM airports"


def drop_unused_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines without the twenty unused columns."""
    return cleaning.drop_columns(landing.read_ontime_rows(spark, tables_dir))


DROP_UNUSED_COLUMNS_SQL = (
    'SELECT source_file, ingest_ts, "Year", FlightNum, ArrDelay, DepDelay, Origin, Dest, Distance, '
    "Cancelled, Diverted FROM ontime_rows"
)


def select_columns(
    spark: SparkSession, tables_dir: str, cols: Sequence[str] = ("period", "Origin", "ArrDelay")
) -> DataFrame:
    """Typed flights projected onto ``cols`` (case-insensitive, repeats kept)."""
    return cleaning.select_columns(landing.read_typed_flights(spark, tables_dir), cols)


SELECT_COLUMNS_SQL = with_flights("SELECT period, Origin, ArrDelay FROM flights")


def filter_flag_rows(spark: SparkSession, tables_dir: str, col: str = "Diverted") -> DataFrame:
    """Typed flights whose parsed flag equals 1."""
    return cleaning.filter_flag(landing.read_typed_flights(spark, tables_dir), col)


FILTER_FLAG_ROWS_SQL = with_flights("SELECT * FROM flights WHERE Diverted = 1")


def drop_null_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed flights with no missing kept value, stored for later reports."""
    clean = cleaning.drop_null_rows(landing.read_typed_flights(spark, tables_dir))
    return store_and_read(spark, clean, "clean_flights", (tables_dir,), partition_by=["period"])


DROP_NULL_ROWS_SQL = with_flights(
    'SELECT * FROM flights WHERE "Year" IS NOT NULL AND FlightNum IS NOT NULL AND ArrDelay IS NOT NULL '
    "AND DepDelay IS NOT NULL AND Origin IS NOT NULL AND Dest IS NOT NULL AND Distance IS NOT NULL "
    "AND Cancelled IS NOT NULL AND Diverted IS NOT NULL"
)


def drop_null_subset(
    spark: SparkSession, tables_dir: str, cols: Sequence[str] = ("ArrDelay",)
) -> DataFrame:
    """Typed flights with a value in each of ``cols``."""
    return cleaning.drop_null_subset(landing.read_typed_flights(spark, tables_dir), cols)


DROP_NULL_SUBSET_SQL = with_flights("SELECT * FROM flights WHERE ArrDelay IS NOT NULL")


def dedupe_flight_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct landed lines, stored as a table."""
    lines = cleaning.dedupe_lines(landing.read_ontime_rows(spark, tables_dir))
    return store_and_read(spark, lines, "distinct_lines", (tables_dir,))


DEDUPE_FLIGHT_ROWS_SQL = f"SELECT DISTINCT {RAW_COLUMN_LIST} FROM ontime_rows"


def read_table_or_none(spark: SparkSession, schema, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, if there is one."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def _staged(spark: SparkSession, schema, staging: str, batch: int) -> DataFrame | None:
    """The merged lines that ``batch`` left at ``staging``, if it got as far as that."""
    try:
        spark.read.text(f"{staging}/_SUCCESS").limit(1).collect()
        staged = spark.read.schema(schema).parquet(staging).where(F.col(STAGED_BATCH) == batch)
        return staged if staged.limit(1).count() else None
    except AnalysisException:
        return None


STAGED_BATCH = "merge_batch"


def _replace_years(lines: DataFrame, table: str) -> None:
    """Store lines in place of the table's lines of the same file years."""
    write_report(lines, table, partition_by=["period"], partitionOverwriteMode="dynamic")


def merge_latest_versions(
    spark: SparkSession, updates: DataFrame, table: str, staging: str, batch: int | None = None
) -> None:
    """Merge landed lines into the corrected-flights table at ``table``.

    The table is partitioned by file year and the flight key contains the
    file, so only the years present in ``updates`` are read and rewritten.
    The merged years are first written in full to ``staging``, replacing what
    the last merge left there; the table's years are then replaced from it, so
    a failure while replacing never loses the merged result.  A streaming
    ``batch`` replayed after such a failure copies its staged result again
    instead of merging against a half-replaced table.  Updates for years that
    the table doesn't hold yet replace nothing, so they are written straight to
    the table; after a failure the same updates merge with what got there.
    Merging the same lines again changes nothing.
    """
    updates = cleaning.raw_projection(updates).withColumn("period", period_of("source_file"))
    number = -1 if batch is None else batch
    schema = updates.withColumn(STAGED_BATCH, F.lit(number)).schema
    staged = None if batch is None else _staged(spark, schema, staging, batch)
    if staged is None:
        years = [r[0] for r in updates.select("period").distinct().collect()]
        current = read_table_or_none(spark, updates.schema, table)
        if current is not None and years:
            wanted = F.col("period").isin([y for y in years if y is not None])
            if None in years:
                wanted = wanted | F.col("period").isNull()
            current = current.where(wanted)
        if current is None or not current.limit(1).count():
            _replace_years(cleaning.latest_versions(updates), table)
            return
        merged = cleaning.latest_versions(updates.unionByName(current))
        write_report(merged.withColumn(STAGED_BATCH, F.lit(number)), staging, partition_by=[STAGED_BATCH, "period"])
        staged = spark.read.schema(schema).parquet(staging)
    _replace_years(staged.drop(STAGED_BATCH), table)


def upsert_flight_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep only the latest delivered version of every flight, merged into a table.

    All landed lines are the input, so a run after a failed one repairs the
    table by merging again.
    """
    raw = landing.read_ontime_rows(spark, tables_dir)
    table = output_path(spark, "corrected_flights", tables_dir)
    merge_latest_versions(spark, raw, table, f"{table}_staging")
    return spark.read.schema(raw.schema).parquet(table).select(*landing.RAW_COLUMNS)


UPSERT_FLIGHT_CORRECTIONS_SQL = f"""
WITH ranked AS (
  SELECT *, max(ingest_ts) OVER (PARTITION BY source_file, "Year", "Month", DayofMonth, UniqueCarrier,
                                 FlightNum, CRSDepTime, Origin, Dest) AS newest
  FROM ontime_rows
)
SELECT DISTINCT {RAW_COLUMN_LIST} FROM ranked WHERE ingest_ts = newest
"""


def quarantine_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split lines into good ones (stored as typed flights) and quarantined ones.

    The two outputs are written by two scans of the lines rather than by
    caching them: a second Parquet read costs less than spilling the whole
    table to executor disks.  Returns the stored quarantine table: failing
    lines with the names of the columns that failed.
    """
    raw = landing.read_ontime_rows(spark, tables_dir)
    good, bad = cleaning.split_bad_rows(raw)
    write_report(landing.typed_flights(good), output_path(spark, "checked_flights", tables_dir), partition_by=["period"])
    return store_and_read(spark, bad, "quarantined_lines", (tables_dir,))


def _bad_if(name: str, flag: bool = False) -> str:
    c = f'"{name}"'
    test = f"NOT {is_number(c)}"
    if flag:
        test = f"({test} OR NOT ({number(c)} IN (0.0, 1.0)) OR isnan({number(c)}))"
    return f"CASE WHEN NOT {missing(c)} AND {test} THEN '{name}' END"


QUARANTINE_BAD_ROWS_SQL = f"""
WITH checked AS (
  SELECT *, list_filter([{_bad_if('Year')}, {_bad_if('FlightNum')}, {_bad_if('ArrDelay')},
      {_bad_if('DepDelay')}, {_bad_if('Distance')}, {_bad_if('Cancelled', True)},
      {_bad_if('Diverted', True)}], lambda x: x IS NOT NULL) AS bad_columns
  FROM ontime_rows
)
SELECT * FROM checked WHERE len(bad_columns) > 0
"""


def export_flights_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed flights as CSV with a header, one folder per year, nulls as NA.

    Spaces in codes are kept (no trimming on write or read), and the files
    are read back through the same parse rule as the landed lines.
    """
    flights = landing.read_typed_flights(spark, tables_dir)
    path = output_path(spark, "flights_csv", tables_dir)
    as_text = flights.select("period", *[F.col(c).cast("string").alias(c) for c in landing.KEPT_COLUMNS])
    csv_options = dict(header="true", nullValue="NA", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
    write_report(spread_rows(as_text), path, fmt="csv", partition_by=["period"], **csv_options)
    text_schema = "period int, " + ", ".join(f"{c} string" for c in landing.KEPT_COLUMNS)
    back = spark.read.schema(text_schema).options(**csv_options).csv(path)
    return _retype(back)


def _retype(back: DataFrame) -> DataFrame:
    """Parse exported text again; the year comes back from the folder name."""
    typed = landing.typed_flights(back.withColumn("source_file", F.format_string("%d.csv", F.col("period"))))
    return typed.select("period", *landing.KEPT_COLUMNS)


EXPORT_FLIGHTS_CSV_SQL = TYPED_FLIGHTS_SQL


def landing_file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: lines, deliveries, first and last landing times."""
    return quality.landing_file_manifest(landing.read_ontime_rows(spark, tables_dir))


LANDING_FILE_MANIFEST_SQL = """
SELECT source_file,
       TRY_CAST(NULLIF(regexp_extract(source_file, '([0-9]{4})\\.csv$', 1), '') AS INTEGER) AS period,
       count(*)::BIGINT AS lines, count(DISTINCT ingest_ts)::BIGINT AS deliveries,
       min(ingest_ts) AS first_landed, max(ingest_ts) AS last_landed
FROM ontime_rows GROUP BY source_file
"""
