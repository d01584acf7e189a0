"""Reports that follow aircraft, travellers and delays through time and space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlens.functions.parsing import period_of
from flightlens.operators import cleaning, network, rotations, shifts, timetable
from flightlens.plans.ingest import UPSERT_FLIGHT_CORRECTIONS_SQL
from flightlens.plans.sql_rules import date, finite, flag, period, text, whole_int
from flightlens.sources import landing


def _corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.latest_versions(landing.read_ontime_rows(spark, tables_dir))


def knock_on_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late departures after a late arrival of the same aircraft, per file year."""
    periods = landing.read_ontime_rows(spark, tables_dir).select(period_of("source_file").alias("period"))
    return rotations.knock_on_delays(_corrected(spark, tables_dir), periods)


KNOCK_ON_DELAYS_SQL = f"""
WITH corrected AS ({UPSERT_FLIGHT_CORRECTIONS_SQL}),
f AS (
  SELECT row_number() OVER () AS id, {period()} AS period, {text('TailNum')} AS tail, {whole_int('"Year"')} AS y,
         {whole_int('"Month"')} AS m, {whole_int('DayofMonth')} AS d, {whole_int('CRSDepTime')} AS t,
         {text('Origin')} AS o, {text('Dest')} AS a, {finite('DepDelay')} AS dep, {finite('ArrDelay')} AS arr
  FROM corrected
),
g AS (SELECT * FROM f WHERE tail IS NOT NULL AND y IS NOT NULL AND m IS NOT NULL AND d IS NOT NULL AND t IS NOT NULL
      AND dep IS NOT NULL AND arr IS NOT NULL),
earlier AS (
  SELECT x.id, p.a, p.arr, p.t, max(p.t) OVER (PARTITION BY x.id) AS latest, x.o
  FROM g x JOIN g p ON x.tail = p.tail AND x.y = p.y AND x.m = p.m AND x.d = p.d AND p.t < x.t
),
met AS (SELECT id, max(arr) AS before FROM earlier WHERE t = latest AND a = o GROUP BY id),
periods AS (SELECT DISTINCT {period()} AS period FROM ontime_rows)
SELECT q.period, count(g.id)::BIGINT AS flights, count(met.id)::BIGINT AS turnarounds,
       count(*) FILTER (WHERE met.id IS NOT NULL AND dep >= 15)::BIGINT AS late_departures,
       count(*) FILTER (WHERE before >= 15 AND dep >= 15)::BIGINT AS knock_on
FROM periods q LEFT JOIN g ON q.period IS NOT DISTINCT FROM g.period LEFT JOIN met ON g.id = met.id GROUP BY q.period
"""


def flights_in_air(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights in the air per origin airport and hour, and the most at one moment."""
    return timetable.flights_in_air(_corrected(spark, tables_dir))


def _clock(column: str) -> str:
    t = whole_int(column)
    return f"(CASE WHEN {t} BETWEEN 0 AND 2400 AND {t} % 100 < 60 THEN {t} // 100 * 60 + {t} % 100 END)"


FLIGHTS_IN_AIR_SQL = f"""
WITH corrected AS ({UPSERT_FLIGHT_CORRECTIONS_SQL}),
read AS (
  SELECT {text('Origin')} AS airport, {flag('Cancelled')} AS cancelled, {date()} AS day, {_clock('CRSDepTime')} AS clock,
         {whole_int('DepDelay')} AS delay, {whole_int('ActualElapsedTime')} AS lasts
  FROM corrected
),
f AS (
  SELECT airport, day::TIMESTAMP + to_minutes(clock + delay) AS leaves, day::TIMESTAMP + to_minutes(clock + delay + lasts) AS lands
  FROM read
  WHERE airport IS NOT NULL AND cancelled IS DISTINCT FROM 1 AND day IS NOT NULL AND clock IS NOT NULL
    AND delay BETWEEN -9999 AND 9999 AND lasts BETWEEN 1 AND 1440
),
touched AS (
  SELECT airport, leaves, lands,
         unnest(generate_series(date_trunc('hour', leaves), lands - INTERVAL 1 MINUTE, INTERVAL 1 HOUR)) AS hour
  FROM f
),
moments AS (SELECT DISTINCT airport, hour, greatest(leaves, hour) AS at FROM touched),
aloft AS (
  SELECT m.airport, m.hour, m.at, count(*) AS n
  FROM moments m JOIN touched t ON m.airport = t.airport AND m.hour = t.hour AND t.leaves <= m.at AND m.at < t.lands
  GROUP BY 1, 2, 3
)
SELECT t.airport, t.hour, t.flights, p.peak
FROM (SELECT airport, hour, count(*)::BIGINT AS flights FROM touched GROUP BY 1, 2) t
JOIN (SELECT airport, hour, max(n)::BIGINT AS peak FROM aloft GROUP BY 1, 2) p ON t.airport = p.airport AND t.hour = p.hour
"""


def best_times_to_fly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours, weekdays and months of each airport, ranked by mean arrival delay."""
    return timetable.best_times_to_fly(_corrected(spark, tables_dir))


BEST_TIMES_TO_FLY_SQL = f"""
WITH corrected AS ({UPSERT_FLIGHT_CORRECTIONS_SQL}),
f AS (
  SELECT {text('Origin')} AS origin, {finite('ArrDelay')} AS delay, {_clock('CRSDepTime')} // 60 % 24 AS h,
         {whole_int('DayOfWeek')} AS w, {whole_int('"Month"')} AS m
  FROM corrected
),
slots AS (
  SELECT origin, delay, 'hour' AS calendar, h AS slot FROM f WHERE h IS NOT NULL
  UNION ALL SELECT origin, delay, 'weekday', w FROM f WHERE w BETWEEN 1 AND 7
  UNION ALL SELECT origin, delay, 'month', m FROM f WHERE m BETWEEN 1 AND 12
),
figures AS (
  SELECT origin AS airport, calendar, slot, count(*)::BIGINT AS flights, sum(delay) / count(*) AS avg_arr_delay,
         count(*) FILTER (WHERE delay >= 15) / count(*) AS late_share
  FROM slots WHERE origin IS NOT NULL AND delay IS NOT NULL
  GROUP BY GROUPING SETS ((origin, calendar, slot), (calendar, slot))
)
SELECT *, rank() OVER (PARTITION BY airport, calendar ORDER BY avg_arr_delay)::INTEGER AS place FROM figures
"""


def earliest_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How early each airport can be reached from the busiest origin, for every flight date."""
    hub = network.busiest_origin(network.route_pairs(landing.read_typed_flights(spark, tables_dir))).first()
    return timetable.earliest_arrivals(landing.read_ontime_rows(spark, tables_dir), hub[0] if hub else "")


EARLIEST_ARRIVALS_SQL = f"""
WITH RECURSIVE read AS (
  SELECT {date()} AS day, {text('Origin')} AS o, {text('Dest')} AS d, {_clock('CRSDepTime')} AS dep,
         {_clock('CRSArrTime')} AS arr, {whole_int('CRSElapsedTime')} AS lasts
  FROM ontime_rows
),
hub AS (SELECT o AS code FROM read WHERE o IS NOT NULL GROUP BY o ORDER BY count(*) DESC, o LIMIT 1),
legs AS (
  SELECT DISTINCT day, o, d, dep,
         (SELECT t FROM unnest([arr - 1440, arr, arr + 1440, arr + 2880]) AS u(t) ORDER BY abs(t - dep - lasts), t LIMIT 1) AS lands
  FROM read
  WHERE day IS NOT NULL AND o IS NOT NULL AND d IS NOT NULL AND dep IS NOT NULL AND arr IS NOT NULL AND lasts BETWEEN 1 AND 1440
),
reached AS (
  SELECT day, d AS airport, lands FROM legs WHERE o = (SELECT code FROM hub)
  UNION
  SELECT l.day, l.d, l.lands FROM reached r JOIN legs l ON l.day = r.day AND l.o = r.airport AND l.dep >= r.lands
)
SELECT day AS flight_date, airport, day::TIMESTAMP + to_minutes(min(lands)) AS arrival
FROM reached WHERE airport <> (SELECT code FROM hub) GROUP BY day, airport
"""


def route_delay_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years in which a route's arrival delay moved to a new lasting level."""
    return shifts.route_delay_shifts(landing.read_typed_flights(spark, tables_dir))
