"""Streaming jobs resume from their checkpoint: files landing after a stop
are consumed once, and the final result equals the batch report."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from flightlens.operators import cleaning, trends
from flightlens.sources import landing, sinks
from flightlens.streaming import jobs


@pytest.fixture()
def landing_dir(spark, data_root, tmp_path):
    """A landing folder that first holds half of the lines; ``land_rest`` adds the others."""
    source = f"{data_root}/sf0.001"
    raw = landing.read_ontime_rows(spark, source)
    first = raw.where(F.col("source_file") < "ontime/1998")
    rest = raw.where(F.col("source_file") >= "ontime/1998")
    folder = tmp_path / "landing"
    first.coalesce(1).write.parquet(str(tmp_path / "part1"))
    rest.coalesce(1).write.parquet(str(tmp_path / "part2"))
    folder.mkdir()
    shutil.copy(next((tmp_path / "part1").glob("*.parquet")), folder / "ontime_rows.parquet")
    shutil.copy(f"{source}/airports.parquet", folder / "airports.parquet")

    def land_rest():
        shutil.copy(next((tmp_path / "part2").glob("*.parquet")), folder / "ontime_rows-2.parquet")

    return str(folder), land_rest, raw


def test_counts_resume_without_double_counting(spark, landing_dir):
    folder, land_rest, raw = landing_dir
    jobs.stream_yearly_counts(spark, folder)
    land_rest()
    jobs.stream_yearly_counts(spark, folder)
    again = jobs.stream_yearly_counts(spark, folder)
    expected = trends.yearly_report(landing.typed_flights(raw), ["flights", "cancelled", "diverted"])
    assert sorted(again.collect()) == sorted(expected.collect())


def test_ingest_and_dedupe_resume_exactly_once(spark, landing_dir):
    folder, land_rest, raw = landing_dir
    jobs.stream_ingest_flight_files(spark, folder)
    jobs.stream_dedupe_flight_rows(spark, folder)
    land_rest()
    flights = jobs.stream_ingest_flight_files(spark, folder)
    distinct = jobs.stream_dedupe_flight_rows(spark, folder)
    assert flights.count() == raw.count()
    assert distinct.count() == raw.distinct().count()


def test_repeats_in_later_deliveries_are_dropped_without_streaming_state(spark, landing_dir, monkeypatch, tmp_path):
    """The table itself tells which lines were seen, also when the stream has lost its progress."""
    folder, land_rest, raw = landing_dir
    jobs.stream_dedupe_flight_rows(spark, folder)
    land_rest()
    again = raw.where(F.col("source_file") >= "ontime/1995").withColumn("TailNum", F.lit(None).cast("string"))
    raw.where(F.col("source_file") < "ontime/1995").unionByName(again).unionByName(again).coalesce(1).write.parquet(str(tmp_path / "again"))
    jobs.stream_dedupe_flight_rows(spark, folder)
    shutil.copy(next((tmp_path / "again").glob("*.parquet")), f"{folder}/ontime_rows-3.parquet")
    expected = sorted(map(str, raw.unionByName(again).distinct().collect()))
    assert sorted(map(str, jobs.stream_dedupe_flight_rows(spark, folder).collect())) == expected
    checkpoints = Path(sinks.checkpoint_base(spark).removeprefix("file:"))
    progress = list(checkpoints.glob(f"*/{sinks.source_tag(folder)}"))
    assert progress and not any((p / "state").exists() for p in progress)
    monkeypatch.setattr(jobs, "checkpoint_base", lambda _: str(tmp_path / "new_progress"))
    assert sorted(map(str, jobs.stream_dedupe_flight_rows(spark, folder).collect())) == expected


def test_distinct_lines_of_an_earlier_release_are_taken_over(spark, landing_dir, tmp_path):
    """Lines that only the former table still holds stay, and their repeats are dropped."""
    folder, _, raw = landing_dir
    former = sinks.output_path(spark, "stream_distinct_lines", folder)
    raw.coalesce(1).write.parquet(str(tmp_path / "all"))
    stream = spark.readStream.schema(raw.schema).parquet(str(tmp_path / "all")).dropDuplicates()
    log = str(tmp_path / "former_progress")
    stream.writeStream.format("parquet").option("checkpointLocation", log).trigger(availableNow=True).start(former).awaitTermination()
    for _ in range(2):
        lines = jobs.stream_dedupe_flight_rows(spark, folder)
        assert lines.count() == lines.distinct().count() == raw.distinct().count()


def test_lines_are_compared_with_stored_ones_null_by_null(spark):
    row = "a string, b string"
    lines = spark.createDataFrame([("x", None), ("x", None), (None, "x"), ("y", "NA"), ("z", "z")], row)
    stored = spark.createDataFrame([("x", None), ("y", None), ("z", "z")], row)
    assert sorted(jobs.lines_not_stored(lines, stored).collect(), key=str) == [("y", "NA"), (None, "x")]
    assert jobs.lines_not_stored(lines, lines.limit(0)).count() == 4


def test_upsert_in_batches_equals_one_merge(spark, landing_dir):
    folder, land_rest, raw = landing_dir
    jobs.stream_upsert_corrections(spark, folder)
    land_rest()
    merged = jobs.stream_upsert_corrections(spark, folder)
    expected = cleaning.latest_versions(raw).select(*landing.RAW_COLUMNS)
    assert merged.exceptAll(expected).count() == 0 and expected.exceptAll(merged).count() == 0


def test_payload_stream_encrypts_each_file_once(spark, data_root, tmp_path):
    from flightlens.functions.cipher import derive_key, gcm_decrypt

    source = f"{data_root}/sf0.001/payload_files.parquet"
    files = spark.read.parquet(source)
    folder = tmp_path / "payload_landing"
    first, rest = files.randomSplit([0.5, 0.5], seed=3)
    first.coalesce(1).write.parquet(str(tmp_path / "p1"))
    rest.coalesce(1).write.parquet(str(tmp_path / "p2"))
    folder.mkdir()
    shutil.copy(next((tmp_path / "p1").glob("*.parquet")), folder / "payload_files.parquet")
    jobs.stream_encrypt_new_payloads(spark, str(folder))
    shutil.copy(next((tmp_path / "p2").glob("*.parquet")), folder / "payload_files-2.parquet")
    jobs.stream_encrypt_new_payloads(spark, str(folder))
    sealed = jobs.stream_encrypt_new_payloads(spark, str(folder))
    assert sealed.count() == files.count() == sealed.select("payload_id").distinct().count()
    key = derive_key("fixture-passphrase", "fixture-salt")
    opened = sealed.select("payload_id", gcm_decrypt(F.col("container"), key).alias("content"))
    assert opened.exceptAll(files.select("payload_id", "content")).count() == 0


def test_batch_upsert_merges_new_deliveries_into_the_table(spark, landing_dir, tmp_path):
    """A second run over more deliveries merges them, never reusing the last result."""
    from flightlens.plans import ingest

    folder, _, raw = landing_dir
    ingest.upsert_flight_corrections(spark, folder)
    raw.coalesce(1).write.parquet(str(tmp_path / "all"))
    shutil.copy(next((tmp_path / "all").glob("*.parquet")), f"{folder}/ontime_rows.parquet")
    expected = cleaning.latest_versions(raw).select(*landing.RAW_COLUMNS)
    for _ in range(2):
        table = ingest.upsert_flight_corrections(spark, folder)
        assert table.exceptAll(expected).count() == 0 and expected.exceptAll(table).count() == 0


def test_live_reports_resume_and_equal_the_batch_reports(spark, landing_dir):
    from flightlens.operators import geography, quality

    folder, land_rest, raw = landing_dir
    jobs.stream_null_profile(spark, folder)
    jobs.stream_landing_volume(spark, folder)
    jobs.stream_origin_state_flights(spark, folder)
    land_rest()
    for _ in range(2):
        nulls = jobs.stream_null_profile(spark, folder)
        volume = jobs.stream_landing_volume(spark, folder)
        states = jobs.stream_origin_state_flights(spark, folder)
    airports = spark.read.parquet(f"{folder}/airports.parquet")
    expected_nulls = quality.null_profile(raw)
    expected_volume = raw.groupBy(F.to_date("ingest_ts").alias("landing_day")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("source_file").alias("files")
    )
    expected_states = geography.flights_by_origin_state(landing.typed_flights(raw), airports)
    for got, want in ((nulls, expected_nulls), (volume, expected_volume), (states, expected_states)):
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_new_years_are_written_once_and_survive_a_stopped_write(spark, landing_dir, tmp_path):
    """The first merge needs no staged copy; merging over half of its years gives the same table."""
    from flightlens.plans import ingest

    raw = landing_dir[2]
    table, staging = f"{tmp_path}/table", tmp_path / "staging"
    ingest.merge_latest_versions(spark, raw.where(F.col("source_file") < "ontime/1998"), table, str(staging), 0)
    assert not staging.exists()
    ingest.merge_latest_versions(spark, raw, table, str(staging), 0)
    merged = spark.read.schema(raw.schema).parquet(table).select(*landing.RAW_COLUMNS)
    expected = cleaning.latest_versions(raw).select(*landing.RAW_COLUMNS)
    assert merged.exceptAll(expected).count() == 0 and expected.exceptAll(merged).count() == 0
