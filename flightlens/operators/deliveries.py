"""How the reports changed as later deliveries corrected earlier flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.functions.parsing import parse_flag, period_of
from flightlens.operators.cleaning import FLIGHT_KEY, split_by_repeats
from flightlens.sources.landing import with_numbers

FIGURES = ["flights", "cancelled", "delayed", "delay"]


def _figures(lines: DataFrame, *keys: str) -> DataFrame:
    """Flights, cancellations, and count and sum of the finite arrival delays."""
    read = with_numbers(lines, ["ArrDelay"]).withColumn("_cancelled", parse_flag("Cancelled") == 1)
    return read.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if("_cancelled").alias("cancelled"),
        F.count("n_ArrDelay").alias("delayed"),
        F.coalesce(F.sum("n_ArrDelay"), F.lit(0.0)).alias("delay"),
    )


def report_history(raw: DataFrame) -> DataFrame:
    """Each file year's flights, cancellations and mean arrival delay as known
    after every delivery, with each flight in its newest version so far.

    The lines become a ledger of changes: a delivery adds the versions it
    brings and takes back those they replace.  Running sums of the ledger give
    every row in one pass, however many deliveries there are.  Only flights
    sent more than once need their versions ordered.
    """
    lines = raw.withColumn("period", period_of("source_file"))
    single, shared = split_by_repeats(lines)
    versions = _figures(shared.dropDuplicates(), "period", "ingest_ts", *FLIGHT_KEY)
    order = Window.partitionBy(*FLIGHT_KEY).orderBy("ingest_ts")
    changes = versions.select(
        "period", "ingest_ts", *[(F.col(c) - F.coalesce(F.lag(c).over(order), F.lit(0))).alias(c) for c in FIGURES]
    )
    ledger = _figures(single, "period", "ingest_ts").unionByName(changes)
    steps = ledger.groupBy("period", "ingest_ts").agg(*[F.sum(c).alias(c) for c in FIGURES])
    so_far = Window.partitionBy("period").orderBy("ingest_ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = steps.select("period", "ingest_ts", *[F.sum(c).over(so_far).alias(c) for c in FIGURES])
    return known.select("period", "ingest_ts", "flights", "cancelled", F.try_divide("delay", "delayed").alias("avg_arr_delay"))
