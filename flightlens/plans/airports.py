"""Airport, route and state reports, and checks of the airport lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlens.operators import geography, places
from flightlens.plans.sql_rules import finite, with_flights
from flightlens.sources import landing
from flightlens.sources.sinks import store_and_read


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return landing.read_typed_flights(spark, tables_dir), landing.read_airports(spark, tables_dir)


def flights_per_airport(spark: SparkSession, tables_dir: str, key: str = "Origin") -> DataFrame:
    """Lines per file year and airport code (the null code counts 0)."""
    return geography.flights_per_airport(landing.read_typed_flights(spark, tables_dir), key)


def join_airport_state(spark: SparkSession, tables_dir: str, key: str = "Origin") -> DataFrame:
    """Every typed flight with the state of its airport, exact-code inner join."""
    flights, airports = _inputs(spark, tables_dir)
    return geography.join_airport_state(flights, airports, key)


def origin_state_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures per origin state over all years, stored as a report."""
    flights, airports = _inputs(spark, tables_dir)
    return store_and_read(spark, geography.flights_by_origin_state(flights, airports), "origin_state_flights", (tables_dir,))


def dest_state_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals per destination state over all years, stored as a report."""
    flights, airports = _inputs(spark, tables_dir)
    return store_and_read(spark, geography.flights_by_dest_state(flights, airports), "dest_state_flights", (tables_dir,))


def cumulative_state_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running departures per origin state through the file years."""
    flights, airports = _inputs(spark, tables_dir)
    return geography.cumulative_state_flights(flights, airports)


def state_delay_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running departures over yearly total delay, summed per state; stored."""
    flights, airports = _inputs(spark, tables_dir)
    return store_and_read(spark, geography.state_delay_index(flights, airports), "state_delay_index", (tables_dir,))


def avg_arr_delay_by_origin_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean arrival delay of the flights departing each state."""
    flights, airports = _inputs(spark, tables_dir)
    return geography.avg_arr_delay_by_state(flights, airports, "Origin")


def avg_arr_delay_by_dest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean arrival delay of the flights arriving in each state."""
    flights, airports = _inputs(spark, tables_dir)
    return geography.avg_arr_delay_by_state(flights, airports, "Dest")


def state_year_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per origin state and year: flights, cancellations, diversions, mean delay; stored."""
    flights, airports = _inputs(spark, tables_dir)
    report = geography.state_year_report(flights, airports)
    return store_and_read(spark, report, "state_year_flights", (tables_dir,), ["period"])


def airport_year_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per origin airport and year: flights, cancellations, diversions, mean delay."""
    return geography.airport_year_report(landing.read_typed_flights(spark, tables_dir))


def route_year_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per route and year: flights, mean distance and mean arrival delay."""
    return geography.route_year_report(landing.read_typed_flights(spark, tables_dir))


def top_origin_airports(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k busiest origins of every file year."""
    return geography.top_airports(landing.read_typed_flights(spark, tables_dir), "Origin", k)


def top_dest_airports(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k busiest destinations of every file year."""
    return geography.top_airports(landing.read_typed_flights(spark, tables_dir), "Dest", k)


def unknown_airport_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes flown from or to that the lookup lacks, with yearly counts."""
    flights, airports = _inputs(spark, tables_dir)
    return geography.unknown_airport_codes(flights, airports)


def duplicate_airport_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup codes listed more than once."""
    return geography.duplicate_airport_codes(landing.read_airports(spark, tables_dir))


def airports_without_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup rows whose code no flight uses."""
    flights, airports = _inputs(spark, tables_dir)
    return geography.airports_without_flights(flights, airports)


FLIGHTS_PER_AIRPORT_SQL = with_flights(
    "SELECT period, Origin AS airport, count(Origin)::BIGINT AS flights FROM flights GROUP BY period, Origin"
)
JOIN_AIRPORT_STATE_SQL = with_flights(
    "SELECT f.*, a.state FROM flights f JOIN airports a ON f.Origin = a.iata"
)
ORIGIN_STATE_FLIGHTS_SQL = with_flights(
    "SELECT a.state, count(*)::BIGINT AS flights FROM flights f JOIN airports a ON f.Origin = a.iata GROUP BY a.state"
)
DEST_STATE_FLIGHTS_SQL = with_flights(
    "SELECT a.state, count(*)::BIGINT AS flights FROM flights f JOIN airports a ON f.Dest = a.iata GROUP BY a.state"
)
_STATE_RUNNING = """
, n AS (SELECT f.period, a.state, count(*) AS n FROM flights f JOIN airports a ON f.Origin = a.iata
        GROUP BY f.period, a.state)
, periods AS (SELECT DISTINCT period FROM flights)
, grid AS (SELECT s.state, p.period FROM (SELECT DISTINCT state FROM n) s, periods p)
, running AS (
  SELECT g.period, g.state,
         (SELECT sum(n.n) FROM n WHERE n.state IS NOT DISTINCT FROM g.state AND n.period <= g.period)::BIGINT
           AS cumulative_flights
  FROM grid g
)
"""
CUMULATIVE_STATE_FLIGHTS_SQL = with_flights(
    _STATE_RUNNING + "SELECT period, state, cumulative_flights FROM running WHERE cumulative_flights > 0"
)
STATE_DELAY_INDEX_SQL = with_flights(
    _STATE_RUNNING
    + """
, d AS (SELECT period, sum(ArrDelay) AS total FROM flights GROUP BY period)
SELECT r.state,
       coalesce(sum(CASE WHEN d.total IS NOT NULL AND d.total <> 0 THEN r.cumulative_flights / d.total END), 0.0)
         AS delay_index
FROM running r LEFT JOIN d ON r.period = d.period
WHERE r.cumulative_flights > 0
GROUP BY r.state
"""
)
AVG_ARR_DELAY_BY_ORIGIN_STATE_SQL = with_flights(
    "SELECT a.state, avg(f.ArrDelay) AS avg_arr_delay FROM flights f JOIN airports a ON f.Origin = a.iata "
    "GROUP BY a.state"
)
AVG_ARR_DELAY_BY_DEST_STATE_SQL = with_flights(
    "SELECT a.state, avg(f.ArrDelay) AS avg_arr_delay FROM flights f JOIN airports a ON f.Dest = a.iata "
    "GROUP BY a.state"
)
_MEASURES = (
    "count(*)::BIGINT AS flights, count(*) FILTER (WHERE Cancelled = 1)::BIGINT AS cancelled, "
    "count(*) FILTER (WHERE Diverted = 1)::BIGINT AS diverted, avg(ArrDelay) AS avg_arr_delay"
)
STATE_YEAR_FLIGHTS_SQL = with_flights(
    f"SELECT f.period, a.state, {_MEASURES} FROM flights f JOIN airports a ON f.Origin = a.iata "
    "GROUP BY f.period, a.state"
)
AIRPORT_YEAR_REPORT_SQL = with_flights(
    f"SELECT period, Origin AS airport, {_MEASURES} FROM flights WHERE Origin IS NOT NULL GROUP BY period, Origin"
)
ROUTE_YEAR_FLIGHTS_SQL = with_flights(
    "SELECT period, Origin, Dest, count(*)::BIGINT AS flights, avg(Distance) AS avg_distance, "
    "avg(ArrDelay) AS avg_arr_delay FROM flights WHERE Origin IS NOT NULL AND Dest IS NOT NULL "
    "GROUP BY period, Origin, Dest"
)


def _top_sql(col: str) -> str:
    return with_flights(
        f"""
, c AS (SELECT period, {col} AS airport, count(*)::BIGINT AS flights FROM flights
        WHERE {col} IS NOT NULL GROUP BY period, {col})
, r AS (SELECT *, row_number() OVER (PARTITION BY period ORDER BY flights DESC, airport ASC) AS rank
        FROM c)
SELECT period, rank::INTEGER AS rank, airport, flights FROM r WHERE rank <= 10
"""
    )


TOP_ORIGIN_AIRPORTS_SQL = _top_sql("Origin")
TOP_DEST_AIRPORTS_SQL = _top_sql("Dest")
UNKNOWN_AIRPORT_CODES_SQL = with_flights(
    """
SELECT period, 'origin' AS role, Origin AS code, count(*)::BIGINT AS flights FROM flights
WHERE Origin IS NOT NULL AND Origin NOT IN (SELECT iata FROM airports WHERE iata IS NOT NULL)
GROUP BY period, Origin
UNION ALL
SELECT period, 'dest' AS role, Dest AS code, count(*)::BIGINT AS flights FROM flights
WHERE Dest IS NOT NULL AND Dest NOT IN (SELECT iata FROM airports WHERE iata IS NOT NULL)
GROUP BY period, Dest
"""
)
DUPLICATE_AIRPORT_CODES_SQL = """
SELECT iata, count(*)::BIGINT AS copies,
       (count(DISTINCT state) + max(CASE WHEN state IS NULL THEN 1 ELSE 0 END))::BIGINT AS states
FROM airports GROUP BY iata HAVING count(*) >= 2
"""
AIRPORTS_WITHOUT_FLIGHTS_SQL = with_flights(
    """
SELECT iata, state FROM airports
WHERE iata NOT IN (SELECT Origin FROM flights WHERE Origin IS NOT NULL
                   UNION SELECT Dest FROM flights WHERE Dest IS NOT NULL)
"""
)


def conform_airport_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many origin and destination codes the lookup settles, per file year.

    Stores every flight once with both states (``conformed_flights``) and the
    codes that need a person's decision (``codes_to_review``).
    """
    settled = places.with_settled_states(*_inputs(spark, tables_dir))
    stored = store_and_read(spark, settled, "conformed_flights", (tables_dir,))
    store_and_read(spark, places.codes_to_review(stored), "codes_to_review", (tables_dir,))
    return places.outcome_counts(stored)


CONFORM_AIRPORT_CODES_SQL = with_flights("""
, codes AS (
  SELECT period, 'origin' AS role, Origin AS code FROM flights
  UNION ALL SELECT period, 'dest', Dest FROM flights
),
states AS (SELECT iata, lower(trim(iata, ' ')) AS loose, coalesce('=' || state, 'null') AS state FROM airports),
exact AS (SELECT iata, count(DISTINCT state) AS n FROM states GROUP BY 1),
loose AS (SELECT loose, count(DISTINCT state) AS n FROM states GROUP BY 1)
SELECT period, role,
       CASE WHEN code IS NULL THEN 'missing' WHEN coalesce(e.n, l.n) IS NULL THEN 'unknown'
            WHEN coalesce(e.n, l.n) > 1 THEN 'ambiguous' WHEN e.n = 1 THEN 'matched' ELSE 'repaired' END AS outcome,
       count(*)::BIGINT AS flights
FROM codes LEFT JOIN exact e ON code = e.iata LEFT JOIN loose l ON lower(trim(code, ' ')) = l.loose
GROUP BY 1, 2, 3
""")


def nearest_alternative_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three nearest other airports with departures for each airport of the lookup."""
    flights, airports = _inputs(spark, tables_dir)
    return places.nearest_airports(airports, flights.select(flights["Origin"].alias("airport")))


NEAREST_ALTERNATIVE_AIRPORTS_SQL = with_flights(f"""
, places AS (
  SELECT DISTINCT iata, radians({finite('lat')}) AS lat, radians({finite('long')}) AS lon FROM airports
  WHERE {finite('lat')} BETWEEN -90 AND 90 AND {finite('long')} BETWEEN -180 AND 180
),
pairs AS (
  SELECT a.iata AS airport, b.iata AS alternative,
         min(2 * 3958.8 * asin(least(1, sqrt(sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2)))) AS miles
  FROM places a JOIN places b ON a.iata <> b.iata
  WHERE b.iata IN (SELECT Origin FROM flights)
  GROUP BY 1, 2
)
SELECT airport, row_number() OVER (PARTITION BY airport ORDER BY miles, alternative)::INTEGER AS place, alternative, miles
FROM pairs QUALIFY place <= 3
""")
