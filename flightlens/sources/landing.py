"""Read the landed on-time lines, the airport lookup and the payload files.

The landing tables keep every field as the text that arrived.  ``typed_flights``
is the one place where that text becomes typed columns; every report reads its
output, so all of them share one parse rule.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.functions.parsing import (
    parse_double,
    parse_flag,
    parse_int,
    parse_long,
    parse_numeral,
    period_of,
    present_text,
)

# The raw columns of a yearly on-time file, in file order, after the two
# landing columns source_file and ingest_ts.
FLIGHT_FILE_COLUMNS = [
    "Year", "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime",
    "ArrTime", "CRSArrTime", "UniqueCarrier", "FlightNum", "TailNum",
    "ActualElapsedTime", "CRSElapsedTime", "AirTime", "ArrDelay", "DepDelay",
    "Origin", "Dest", "Distance", "TaxiIn", "TaxiOut", "Cancelled",
    "CancellationCode", "Diverted", "CarrierDelay", "WeatherDelay", "NASDelay",
    "SecurityDelay", "LateAircraftDelay",
]
LANDING_COLUMNS = ["source_file", "ingest_ts"]
RAW_COLUMNS = LANDING_COLUMNS + FLIGHT_FILE_COLUMNS

# The twenty flight columns no analysis uses; they are dropped at load.
UNUSED_COLUMNS = [
    "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime",
    "ArrTime", "CRSArrTime", "UniqueCarrier", "TailNum", "ActualElapsedTime",
    "CRSElapsedTime", "AirTime", "TaxiIn", "TaxiOut", "CancellationCode",
    "CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
]

# The nine flight columns kept after the unused ones are dropped.
KEPT_COLUMNS = [
    "Year", "FlightNum", "ArrDelay", "DepDelay", "Origin", "Dest", "Distance",
    "Cancelled", "Diverted",
]

# The typed flights: the file year plus the nine kept columns.
TYPED_SCHEMA = (
    "period int, Year int, FlightNum bigint, ArrDelay double, DepDelay double, "
    "Origin string, Dest string, Distance double, Cancelled int, Diverted int"
)
TYPED_COLUMNS = ["period"] + KEPT_COLUMNS


# The largest generated method, in bytes: Spark's default, and what the JVM still compiles.
METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"
DEFAULT_METHOD_LIMIT = "65535"
COMPILED_METHOD_BYTES = 8000


def table_path(tables_dir: str, name: str) -> str:
    """Location of one Parquet table in a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_ontime_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed lines of the yearly on-time files, every field as text.

    Steps over all 31 fields can grow into methods that the JVM never compiles.
    Unless the session sets its own limit, Spark is told to split those steps.
    """
    if spark.conf.get(METHOD_LIMIT_SETTING) == DEFAULT_METHOD_LIMIT:
        spark.conf.set(METHOD_LIMIT_SETTING, COMPILED_METHOD_BYTES)
    return read_table(spark, tables_dir, "ontime_rows")


def read_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The airport lookup, read with no null token."""
    return read_table(spark, tables_dir, "airports")


def read_payload_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload files in the shape of a binary-file listing."""
    return read_table(spark, tables_dir, "payload_files")


def typed_flights(raw: DataFrame) -> DataFrame:
    """Parse landed lines into typed flights, one row per line.

    ``period`` is the year in the file name, never the ``Year`` field, so a
    late-filed or year-less line still counts toward the file it came in.
    Origin and Dest keep their exact text; ``NA`` means null everywhere.
    """
    return raw.select(
        period_of("source_file").alias("period"),
        parse_int("Year").alias("Year"),
        parse_long("FlightNum").alias("FlightNum"),
        parse_double("ArrDelay").alias("ArrDelay"),
        parse_double("DepDelay").alias("DepDelay"),
        present_text("Origin").alias("Origin"),
        present_text("Dest").alias("Dest"),
        parse_double("Distance").alias("Distance"),
        parse_flag("Cancelled").alias("Cancelled"),
        parse_flag("Diverted").alias("Diverted"),
    )


def computed_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns that costly expressions fill, each evaluated once per row.

    They come out of a one-row ``inline``, so the planner keeps them as columns
    instead of copying the expressions into every filter and aggregate above,
    where they would also make generated methods too large to compile.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def with_numbers(raw: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Landed lines plus ``n_<field>``, the finite number in each text field, else null.

    Reports that read many fields use this instead of ``typed_flights``.
    """
    names = {f"n_{c}": parse_numeral(c) for c in fields}
    return computed_once(raw, names).withColumns({n: F.when(F.abs(n) < float("inf"), F.col(n)) for n in names})


def read_typed_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_flights(read_ontime_rows(spark, tables_dir))


def airport_states(airports: DataFrame) -> DataFrame:
    """The two lookup columns every roll-up uses, copied exactly."""
    return airports.select("iata", "state")


def with_period(raw: DataFrame) -> DataFrame:
    """Raw lines plus their file year."""
    return raw.withColumn("period", period_of("source_file"))


def _csv_reader(spark: SparkSession):
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def scan_yearly_csv(
    spark: SparkSession,
    root: str,
    years: Iterable[int],
    typed: bool = True,
) -> DataFrame:
    """Read ``<root>/<year>.csv`` for each year into the landing shape.

    Every field is read as text (no null token, no inference), and the path
    asked for becomes ``source_file``, so the year is the same whether the
    data is one file or a folder of parts.  Each
    file is bound by its own header names, so a year whose columns come in
    another order, or lack some, still lines up; the per-file scans are
    combined with ``unionByName`` into one plan.  With ``typed=True`` the
    result goes through ``typed_flights``.
    """
    parts = []
    for y in years:
        path = f"{root.rstrip('/')}/{int(y)}.csv"
        lines = _csv_reader(spark).csv(path)
        parts.append(
            lines.select(
                F.lit(path).alias("source_file"),
                F.lit(None).cast("timestamp_ntz").alias("ingest_ts"),
                *[F.col(c) for c in lines.columns],
            )
        )
    if not parts:
        raise ValueError("no years to read")
    combined = parts[0]
    for part in parts[1:]:
        combined = combined.unionByName(part, allowMissingColumns=True)
    return typed_flights_from_any(combined) if typed else combined


def typed_flights_from_any(lines: DataFrame) -> DataFrame:
    """``typed_flights`` for inputs that may lack some of the kept columns."""
    missing = [c for c in KEPT_COLUMNS if c not in lines.columns]
    for c in missing:
        lines = lines.withColumn(c, F.lit(None).cast("string"))
    return typed_flights(lines)


def scan_airports_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the airport lookup CSV: header, no null token, all text."""
    return _csv_reader(spark).csv(path)
