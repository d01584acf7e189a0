"""Yearly trend reports over the typed flights.

Every yearly metric is a named aggregate expression over one file year.  A
report is one ``groupBy("period")`` with the metrics it needs, so any mix of
metrics costs a single scan with map-side partial aggregation; the shuffle
carries one small row per period and task, however large the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _count_flag_one(col: str) -> Column:
    return F.count_if(F.col(col) == 1)


def _share(part: Column, whole: Column) -> Column:
    return F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0)


def yearly_metric(name: str) -> Column:
    """The aggregate expression behind one yearly metric."""
    metrics: dict[str, Column] = {
        # every line of the year, null Year and late rows included
        "flights": F.count(F.lit(1)),
        "avg_arr_delay": F.avg("ArrDelay"),
        "avg_distance": F.avg("Distance"),
        "rounded_distance": F.bround(F.avg("Distance"), 0),
        # the sum of the flag, so a flag of 2 adds 2
        "cancelled_sum": F.sum(F.col("Cancelled").cast("bigint")),
        "cancelled": _count_flag_one("Cancelled"),
        "diverted": _count_flag_one("Diverted"),
        "total_arr_delay": F.sum("ArrDelay"),
        "cancelled_pct": _share(_count_flag_one("Cancelled"), F.count(F.lit(1))),
        "diverted_pct": _share(_count_flag_one("Diverted"), F.count(F.lit(1))),
    }
    return metrics[name].alias(name)


SUMMARY_METRICS = [
    "flights", "avg_arr_delay", "avg_distance", "rounded_distance", "cancelled_sum",
    "cancelled", "diverted", "total_arr_delay", "cancelled_pct", "diverted_pct",
]


# Metrics that are 0, not missing, in a year without flights.
COUNTS = ["flights", "cancelled", "diverted"]


def yearly_report(flights: DataFrame, metrics: Sequence[str], periods: Sequence[int] = ()) -> DataFrame:
    """One row per file year present, with the named metrics.

    Years named in ``periods`` have a row even without flights: their counts
    are 0 and their other metrics null.
    """
    report = flights.groupBy("period").agg(*[yearly_metric(m) for m in metrics])
    if not periods:
        return report
    blank = flights.sparkSession.createDataFrame([(p,) for p in periods], "period int").join(report, "period", "left_anti")
    kinds = {f.name: f.dataType for f in report.schema}
    filled = [F.lit(0 if m in COUNTS else None).cast(kinds[m]).alias(m) for m in metrics]
    return report.unionByName(blank.select("period", *filled))


def flights_per_year(flights: DataFrame) -> DataFrame:
    return yearly_report(flights, ["flights"])


def avg_arr_delay_per_year(flights: DataFrame) -> DataFrame:
    return yearly_report(flights, ["avg_arr_delay"])


def avg_distance_per_year(flights: DataFrame) -> DataFrame:
    return yearly_report(flights, ["avg_distance", "rounded_distance"])


def cancelled_per_year(flights: DataFrame) -> DataFrame:
    """Sum of the cancellation flag per year (not a count, not a mean)."""
    return yearly_report(flights, ["cancelled_sum"]).withColumnRenamed("cancelled_sum", "cancelled")


def diverted_per_year(flights: DataFrame) -> DataFrame:
    return yearly_report(flights, ["diverted"])


def diverted_pct_per_year(flights: DataFrame) -> DataFrame:
    return yearly_report(flights, ["diverted", "flights", "diverted_pct"])


def cancelled_pct_per_year(flights: DataFrame) -> DataFrame:
    return yearly_report(flights, ["cancelled", "flights", "cancelled_pct"])


def total_arr_delay_per_year(flights: DataFrame) -> DataFrame:
    return yearly_report(flights, ["total_arr_delay"])


def yearly_summary(flights: DataFrame, periods: Sequence[int] = ()) -> DataFrame:
    """Every yearly metric in one table, from one scan."""
    return yearly_report(flights, SUMMARY_METRICS, periods)


# Each peak metric and the yearly column it is read from.
PEAK_METRICS = {
    "flights": "flights",
    "avg_arr_delay": "avg_arr_delay",
    "avg_distance": "avg_distance",
    "cancelled": "cancelled_sum",
    "diverted": "diverted",
    "diverted_pct": "diverted_pct",
    "cancelled_pct": "cancelled_pct",
}


def yearly_extremes(flights: DataFrame, metrics: dict[str, str] = PEAK_METRICS) -> DataFrame:
    """Lowest and highest yearly value of each metric, nulls ignored.

    The yearly table has one row per period, so the unpivot and the second
    aggregation work on a few dozen rows.
    """
    yearly = yearly_report(flights, sorted(set(metrics.values())))
    long = yearly.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("metric"), F.col(src).cast("double").alias("value"))
                    for name, src in metrics.items()
                ]
            )
        ).alias("m")
    ).select("m.metric", "m.value")
    # min/max treat NaN as the largest value, so NaN-free extremes need no filter.
    return long.groupBy("metric").agg(
        F.min("value").alias("min_value"), F.max("value").alias("max_value")
    )


def trend_line(yearly: DataFrame, x: str = "period", y: str = "avg_arr_delay") -> DataFrame:
    """Least-squares line through yearly points, one output row.

    Points with a null or NaN value are left out.  r2 is null when every
    value is equal; slope and intercept are null with fewer than two points.
    """
    pts = yearly.where(F.col(y).isNotNull() & ~F.isnan(y)).select(
        F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")
    )
    stats = pts.agg(
        F.count(F.lit(1)).alias("periods"),
        F.covar_pop("x", "y").alias("sxy"),
        F.var_pop("x").alias("sxx"),
        F.var_pop("y").alias("syy"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
    )
    enough = F.col("periods") >= 2
    slope = F.when(enough & (F.col("sxx") > 0), F.col("sxy") / F.col("sxx"))
    return stats.select(
        slope.alias("slope"),
        F.when(enough, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(enough & (F.col("syy") > 0), (F.col("sxy") * F.col("sxy")) / (F.col("sxx") * F.col("syy"))).alias("r2"),
        F.col("periods").cast("bigint").alias("periods"),
    )
