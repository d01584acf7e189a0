"""The maintained flight store, its history, and reports on stored clean flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.functions.parsing import period_of
from flightlens.operators import cleaning, deliveries, geography, trends
from flightlens.plans.airports import DEST_STATE_FLIGHTS_SQL, ORIGIN_STATE_FLIGHTS_SQL, STATE_DELAY_INDEX_SQL
from flightlens.plans.ingest import QUARANTINE_BAD_ROWS_SQL, drop_null_rows
from flightlens.plans.sql_rules import RAW_COLUMN_LIST, TYPED_FLIGHTS_SQL, finite, flag, period
from flightlens.plans.trends import CLEAN_YEARLY_SUMMARY_SQL
from flightlens.sources import landing, versions
from flightlens.sources.sinks import cut_lineage, output_path, read_back, store_and_read, write_report

#: File years that a report covers even when they hold no flights.
REPORT_YEARS = range(1987, 2009)


def _per_period(lines: DataFrame, name: str) -> DataFrame:
    period = F.col("period") if "period" in lines.columns else period_of("source_file")
    return lines.groupBy(period.alias("period")).agg(F.count(F.lit(1)).alias("n")).withColumn("what", F.lit(name))


def _build_store(spark: SparkSession, raw: DataFrame, slot: str) -> None:
    """Fill one slot: flights, quarantined lines, the yearly summary and the account.

    Flights that may have been sent again are few, so they are set apart before
    any field is read; their lines are stored once for all steps that compare them.
    """
    once, again = cleaning.split_by_repeats(raw)
    single, bad = cleaning.split_bad_rows(once)
    shared, shared_bad = cleaning.split_bad_rows(cut_lineage(again))
    write_report(bad.unionByName(shared_bad), f"{slot}/quarantined")
    distinct = cut_lineage(shared.dropDuplicates())
    newest = cut_lineage(cleaning.newest_lines(distinct))
    flights = landing.typed_flights(single.unionByName(newest))
    write_report(flights, f"{slot}/flights", partition_by=["period"])
    flights = read_back(spark, flights, f"{slot}/flights")
    write_report(trends.yearly_summary(flights), f"{slot}/yearly_summary")

    counted = {"landed": raw, "quarantined": spark.read.parquet(f"{slot}/quarantined"), "shared": shared, "distinct": distinct, "newest": newest, "kept": flights}
    parts = [_per_period(lines, name) for name, lines in counted.items()]
    long = parts[0]
    for part in parts[1:]:
        long = long.unionByName(part)
    wide = long.groupBy("period").agg(*[F.coalesce(F.sum(F.when(F.col("what") == name, F.col("n"))), F.lit(0)).alias(name) for name in counted])
    account = wide.select(
        "period", "landed", "quarantined", (F.col("shared") - F.col("distinct")).alias("repeats"),
        (F.col("distinct") - F.col("newest")).alias("superseded"), "kept",
    )
    write_report(account.coalesce(1), f"{slot}/account")


def flight_store(spark: SparkSession, tables_dir: str) -> str:
    """Where the store built from ``tables_dir`` lies; read it with ``versions.read_current``."""
    return output_path(spark, "flight_store", tables_dir)


def refresh_flight_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the flight store up to date and account for every landed line.

    Lines that can't be read are set aside, exact repeats collapse, and flights
    sent again keep their latest good version.  The tables ``flights``,
    ``quarantined``, ``yearly_summary`` and ``account`` change together; until
    then, and after a run that stopped, readers see the version before.  A run
    on the same lines changes nothing.
    """
    raw = landing.read_ontime_rows(spark, tables_dir)
    root = flight_store(spark, tables_dir)
    mark = versions.content_mark(raw)
    last = versions.last_publication(spark, root)
    if last is None or last.mark != mark:
        slot = versions.free_slot(spark, root)
        _build_store(spark, raw, slot)
        versions.publish(spark, root, slot, mark)
    return versions.read_current(spark, root, "account")


_VERSION_KEY = 'source_file, "Year", "Month", DayofMonth, UniqueCarrier, FlightNum, CRSDepTime, Origin, Dest'

REFRESH_FLIGHT_STORE_SQL = f"""
WITH bad AS ({QUARANTINE_BAD_ROWS_SQL}),
bad_lines AS (SELECT {period()} AS period, count(*) AS n FROM bad GROUP BY 1),
good AS (SELECT {RAW_COLUMN_LIST} FROM ontime_rows EXCEPT ALL SELECT {RAW_COLUMN_LIST} FROM bad),
distinct_lines AS (SELECT DISTINCT * FROM good),
ranked AS (SELECT *, max(ingest_ts) OVER (PARTITION BY {_VERSION_KEY}) AS newest FROM distinct_lines),
kept AS (SELECT {period()} AS period, count(*) AS n, count(*) FILTER (WHERE ingest_ts = newest) AS kept FROM ranked GROUP BY 1),
landed AS (SELECT {period()} AS period, count(*) AS n FROM ontime_rows GROUP BY 1)
SELECT l.period, l.n::BIGINT AS landed, coalesce(b.n, 0)::BIGINT AS quarantined,
       (l.n - coalesce(b.n, 0) - coalesce(k.n, 0))::BIGINT AS repeats,
       (coalesce(k.n, 0) - coalesce(k.kept, 0))::BIGINT AS superseded, coalesce(k.kept, 0)::BIGINT AS kept
FROM landed l LEFT JOIN bad_lines b ON l.period IS NOT DISTINCT FROM b.period
LEFT JOIN kept k ON l.period IS NOT DISTINCT FROM k.period
"""


def report_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file year's main figures as they stood after every delivery."""
    return deliveries.report_history(landing.read_ontime_rows(spark, tables_dir))


REPORT_HISTORY_SQL = f"""
WITH lines AS (SELECT DISTINCT {period()} AS period, {RAW_COLUMN_LIST} FROM ontime_rows),
moments AS (SELECT DISTINCT period, ingest_ts AS moment FROM lines),
known AS (
  SELECT m.moment, l.*, max(l.ingest_ts) OVER (PARTITION BY m.moment, {_VERSION_KEY}) AS newest
  FROM moments m JOIN lines l ON l.period IS NOT DISTINCT FROM m.period AND l.ingest_ts <= m.moment
)
SELECT period, moment AS ingest_ts, count(*)::BIGINT AS flights,
       count(*) FILTER (WHERE {flag('Cancelled')} = 1)::BIGINT AS cancelled, avg({finite('ArrDelay')}) AS avg_arr_delay
FROM known WHERE ingest_ts = newest GROUP BY 1, 2
"""


def cleaned_report_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every yearly and state report on flights without missing values, one row per figure.

    The clean flights are stored by file year first, and all reports read that
    table, each only the columns it needs.  Years without flights are reported too.
    """
    flights = drop_null_rows(spark, tables_dir)
    airports = landing.read_airports(spark, tables_dir)
    yearly = trends.yearly_summary(flights, list(REPORT_YEARS))
    figures = [F.struct(F.lit(m).alias("report"), F.col(m).cast("double").alias("value")) for m in trends.SUMMARY_METRICS]
    book = yearly.select("period", F.inline(F.array(*figures))).select("report", "period", F.lit(None).cast("string").alias("state"), "value")
    by_state = {
        "origin_flights": geography.flights_by_origin_state(flights, airports),
        "dest_flights": geography.flights_by_dest_state(flights, airports),
        "delay_index": geography.state_delay_index(flights, airports),
    }
    for name, report in by_state.items():
        value = F.col(report.columns[-1]).cast("double").alias("value")
        book = book.unionByName(report.select(F.lit(name).alias("report"), F.lit(None).cast("int").alias("period"), "state", value))
    return store_and_read(spark, book, "cleaned_report_book", (tables_dir,))


def _on_clean_flights(sql: str) -> str:
    """A report's query with the typed flights replaced by those without missing values."""
    complete = " AND ".join(f'"{c}" IS NOT NULL' for c in landing.KEPT_COLUMNS)
    return sql.replace(TYPED_FLIGHTS_SQL, f"SELECT * FROM ({TYPED_FLIGHTS_SQL}) WHERE {complete}")


_YEARLY_FIGURES = "\nUNION ALL\n".join(
    f"SELECT '{m}' AS report, g.period, NULL::VARCHAR AS state, "
    + (f"coalesce(y.{m}, 0)::DOUBLE" if m in trends.COUNTS else f"y.{m}::DOUBLE")
    + " AS value FROM grid g LEFT JOIN yearly y ON g.period = y.period"
    for m in trends.SUMMARY_METRICS
)
CLEANED_REPORT_BOOK_SQL = f"""
WITH yearly AS ({CLEAN_YEARLY_SUMMARY_SQL}),
grid AS (SELECT range::INTEGER AS period FROM range({REPORT_YEARS.start}, {REPORT_YEARS.stop}) UNION SELECT period FROM yearly)
{_YEARLY_FIGURES}
UNION ALL SELECT 'origin_flights', NULL::INTEGER, state, flights::DOUBLE FROM ({_on_clean_flights(ORIGIN_STATE_FLIGHTS_SQL)})
UNION ALL SELECT 'dest_flights', NULL::INTEGER, state, flights::DOUBLE FROM ({_on_clean_flights(DEST_STATE_FLIGHTS_SQL)})
UNION ALL SELECT 'delay_index', NULL::INTEGER, state, delay_index::DOUBLE FROM ({_on_clean_flights(STATE_DELAY_INDEX_SQL)})
"""
