"""Streaming jobs over a landing folder of Parquet files.

Each job reads the files of a landing folder as a stream (any split into
micro-batches), keeps its progress and state in a checkpoint under the
shared checkpoint folder, and stores its result.  Jobs run with an
``availableNow`` trigger: they consume what has landed, then stop; running
one again resumes from its checkpoint, so nothing is dropped or counted
twice after a stop.  Aggregating jobs keep their running state in Spark's
state store and rewrite their small result table from it each batch;
appending jobs use the exactly-once file sink.

Nothing is discarded for lateness: deliveries arrive years out of order, so
no watermark is used.  State therefore grows with the number of groups
(periods, states, days).  De-duplication keeps no state beside its table: new
lines are compared with the stored ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.functions.parsing import is_missing, period_of
from flightlens.operators import cleaning, geography, payloads
from flightlens.plans import airports as _airports
from flightlens.plans import ingest as _ingest
from flightlens.plans import quality as _quality
from flightlens.plans import trends as _trends
from flightlens.plans.ingest import merge_latest_versions, read_table_or_none
from flightlens.plans.payloads import FIXTURE_PASSWORD, FIXTURE_SALT
from flightlens.sources import landing
from flightlens.sources.sinks import checkpoint_base, output_path, source_tag, write_report


def landing_stream(
    spark: SparkSession, folder: str, pattern: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The Parquet data in ``folder`` whose names match ``pattern``, as a stream.

    A match may be a file or a folder of part files; matches and parts that
    land later are picked up by the next batch.
    """
    matches = f"{folder.rstrip('/')}/{pattern}"
    reader = spark.readStream.schema(spark.read.parquet(matches).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(matches)


def _locations(spark: SparkSession, name: str, tables_dir: str) -> tuple[str, str]:
    sink = output_path(spark, name, tables_dir)
    checkpoint = f"{checkpoint_base(spark)}/{name}/{source_tag(tables_dir)}"
    return sink, checkpoint


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def _rewrite_each_batch(path: str, finish: Callable[[DataFrame], DataFrame], partition_by=None):
    """A foreachBatch function that stores ``finish(state)`` in place of the last result."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_report(finish(batch), path, partition_by=partition_by)

    return write


# Landed on-time files: the table file itself and any later parts beside it.
ONTIME_PATTERN = "ontime_rows*.parquet"


def _ontime(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_stream(spark, tables_dir, ONTIME_PATTERN)


def stream_ingest_flight_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append typed flights to a table partitioned by year, exactly once."""
    sink, checkpoint = _locations(spark, "stream_flights", tables_dir)
    flights = landing.typed_flights(_ontime(spark, tables_dir))
    _run(
        flights.writeStream.format("parquet")
        .partitionBy("period")
        .option("checkpointLocation", checkpoint)
        .option("path", sink)
    )
    return spark.read.schema(landing.TYPED_SCHEMA).parquet(sink).select(*landing.TYPED_COLUMNS)


def stream_yearly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live per-year counts of flights, cancellations and diversions."""
    sink, checkpoint = _locations(spark, "stream_yearly_counts", tables_dir)
    counts = landing.typed_flights(_ontime(spark, tables_dir)).groupBy("period").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("Cancelled") == 1).alias("cancelled"),
        F.count_if(F.col("Diverted") == 1).alias("diverted"),
    )
    _run(
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_rewrite_each_batch(sink, lambda df: df))
    )
    return spark.read.parquet(sink).select("period", "flights", "cancelled", "diverted")


def stream_origin_state_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live departures per origin state.

    The stream keeps one running count per origin code; each batch joins
    those counts (not the flights) to the static lookup and sums by state.
    """
    sink, checkpoint = _locations(spark, "stream_origin_state_flights", tables_dir)
    airports = landing.read_airports(spark, tables_dir)
    per_code = (
        landing.typed_flights(_ontime(spark, tables_dir))
        .where(F.col("Origin").isNotNull())
        .groupBy(F.col("Origin").alias("airport"))
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def finish(state: DataFrame) -> DataFrame:
        states = geography.lookup_states(airports)
        joined = state.join(states, state["airport"] == states["iata"], "inner")
        return joined.groupBy("state").agg(F.sum("n").alias("flights"))

    _run(
        per_code.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_rewrite_each_batch(sink, finish))
    )
    return spark.read.parquet(sink).select("state", "flights")


def stream_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live per-year missing-value counts of the nine kept columns."""
    sink, checkpoint = _locations(spark, "stream_null_profile", tables_dir)
    cols = landing.KEPT_COLUMNS
    wide = (
        _ontime(spark, tables_dir)
        .withColumn("period", period_of("source_file"))
        .groupBy("period")
        .agg(*[F.count_if(is_missing(c)).alias(c) for c in cols])
    )

    def finish(state: DataFrame) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("null_count")) for c in cols])
        return state.select("period", F.inline(pairs))

    _run(
        wide.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_rewrite_each_batch(sink, finish, ["period"]))
    )
    return spark.read.schema("column_name string, null_count bigint, period int").parquet(sink).select(
        "period", "column_name", "null_count"
    )


def line_digest(cols: list[str]) -> F.Column:
    """SHA-256 (32 bytes) of a line's fields; nulls and text differ, and so do
    columns.  Fields are taken as text, which keeps timestamps to the microsecond."""
    fields = F.struct(*[F.col(c).cast("string").alias(c) for c in cols])
    return F.unhex(F.sha2(F.to_json(fields, {"ignoreNullFields": "false"}), 256))


def lines_not_stored(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """The distinct lines that ``stored`` doesn't hold; null equals null.

    Only lines that may occur again, in either table, are shuffled and
    compared; of the stored ones no more than their digests.
    """
    cols = lines.columns
    both = lines.withColumn("_stored", F.lit(False)).unionByName(stored.select(*cols, F.lit(True).alias("_stored")))
    single, shared = cleaning.split_by_repeats(both, cols)
    again = shared.where(~F.col("_stored")).select(*cols).dropDuplicates()
    known = shared.where("_stored").select(line_digest(cols).alias("_digest"))
    new = again.withColumn("_digest", line_digest(cols)).join(known, "_digest", "left_anti")
    return single.where(~F.col("_stored")).select(*cols).unionByName(new.select(*cols))


def _stored_lines(lines: DataFrame, table: str, batch_id: int) -> DataFrame:
    """What other batches stored of the files that ``lines`` come from.

    Repeats name the same file, and the stored files keep the order of the
    landed ones, so a range of names lets Spark skip most of a long history.
    """
    stored = read_table_or_none(lines.sparkSession, lines.schema, table)
    if stored is None:
        return lines.limit(0)
    first, last = lines.agg(F.min("source_file"), F.max("source_file")).first()
    same_files = F.col("source_file").between(first, last) | F.col("source_file").isNull()
    return stored.where((F.col("landing_batch") != batch_id) & same_files)


def stream_dedupe_flight_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append each distinct landed line once, however late its repeat arrives.

    The table of distinct lines is also the memory of the lines seen.  Each
    batch has a folder of its own there, so a batch replayed after a stop
    replaces what it had written.  A table that an earlier release kept with
    Spark's own streaming log is taken over by the first batch.
    """
    table, checkpoint = _locations(spark, "stream_distinct_lines_by_batch", tables_dir)
    former = output_path(spark, "stream_distinct_lines", tables_dir)
    raw = _ontime(spark, tables_dir)

    def append(batch: DataFrame, batch_id: int) -> None:
        lines = cleaning.raw_projection(batch)
        kept = read_table_or_none(batch.sparkSession, lines.schema, former) if batch_id == 0 else None
        if kept is not None:
            lines = lines.unionByName(kept)
        new = lines_not_stored(lines, _stored_lines(lines, table, batch_id))
        write_report(new, f"{table}/landing_batch={batch_id}")

    _run(raw.writeStream.option("checkpointLocation", checkpoint).foreachBatch(append))
    return spark.read.schema(raw.schema).parquet(table).select(*landing.RAW_COLUMNS)


def stream_upsert_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every landing batch into the corrected-flights table by flight key.

    Each micro-batch goes through the same staged merge as the batch job,
    tagged by the batch id, so a batch replayed after a restart changes
    nothing, and an older version arriving after a newer one never wins.
    """
    table, checkpoint = _locations(spark, "stream_corrected_flights", tables_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        # The staged result lives with the checkpoint, which decides what is replayed.
        merge_latest_versions(batch.sparkSession, batch, table, f"{checkpoint}/merge_staging", batch_id)

    raw = _ontime(spark, tables_dir)
    _run(raw.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge))
    return spark.read.schema(raw.schema).parquet(table).select(*landing.RAW_COLUMNS)


def stream_landing_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and distinct files landed per calendar day (UTC) of ingest_ts.

    Running state is one count per (day, file); each batch sums the lines
    and counts the files of every day from it.
    """
    sink, checkpoint = _locations(spark, "stream_landing_volume", tables_dir)
    per_file = (
        _ontime(spark, tables_dir)
        .groupBy(F.to_date("ingest_ts").alias("landing_day"), "source_file")
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def finish(state: DataFrame) -> DataFrame:
        return state.groupBy("landing_day").agg(
            F.sum("n").alias("lines"), F.count_distinct("source_file").alias("files")
        )

    _run(
        per_file.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_rewrite_each_batch(sink, finish))
    )
    return spark.read.parquet(sink).select("landing_day", "lines", "files")


def stream_encrypt_new_payloads(
    spark: SparkSession, tables_dir: str, password: str = FIXTURE_PASSWORD, salt: str = FIXTURE_SALT
) -> DataFrame:
    """Encrypt each arriving payload file once and append its container.

    Files are encrypted before repeats are removed, so shuffle files, state
    store and output hold only ids and containers, never plaintext.
    """
    sink, checkpoint = _locations(spark, "stream_payload_containers", tables_dir)
    files = landing_stream(spark, tables_dir, "payload_files*.parquet")
    sealed = payloads.encrypt_payloads(files, password, salt).dropDuplicates(["payload_id"])
    _run(sealed.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", sink))
    return spark.read.schema("payload_id bigint, path string, container binary").parquet(sink)


# Reference SQL of the final results.  A drained stream equals the batch
# report on the whole table, so most reuse the batch queries.
STREAM_INGEST_FLIGHT_FILES_SQL = _ingest.INGEST_FLIGHT_FILES_SQL
STREAM_YEARLY_COUNTS_SQL = (
    "SELECT period, flights, cancelled, diverted FROM (" + _trends.YEARLY_SUMMARY_SQL + ")"
)
STREAM_ORIGIN_STATE_FLIGHTS_SQL = _airports.ORIGIN_STATE_FLIGHTS_SQL
STREAM_NULL_PROFILE_SQL = _quality.NULL_VALUES_REPORT_SQL
STREAM_DEDUPE_FLIGHT_ROWS_SQL = _ingest.DEDUPE_FLIGHT_ROWS_SQL
STREAM_UPSERT_CORRECTIONS_SQL = _ingest.UPSERT_FLIGHT_CORRECTIONS_SQL
STREAM_LANDING_VOLUME_SQL = (
    "SELECT CAST(ingest_ts AS DATE) AS landing_day, count(*)::BIGINT AS lines, "
    "count(DISTINCT source_file)::BIGINT AS files FROM ontime_rows GROUP BY 1"
)
