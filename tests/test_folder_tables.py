"""Landing tables that are folders of part files, and lines without exact repeats."""

from __future__ import annotations

import datetime

import pytest

from flightlens.operators import breakdowns, cleaning
from flightlens.plans import ingest, trends
from flightlens.sources import landing
from flightlens.streaming import jobs


@pytest.fixture
def folder(spark, data_root, tmp_path):
    """Two thirds of the small tables as folders of parts; the function lands the rest."""
    parts = spark.read.parquet(f"{data_root}/sf0.001/ontime_rows.parquet").randomSplit([1.0, 1.0, 1.0], 3)
    parts[0].unionByName(parts[1]).repartition(3).write.parquet(f"{tmp_path}/ontime_rows.parquet")
    for name in ("payload_files", "airports"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").repartition(2).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path), lambda: parts[2].write.mode("append").parquet(f"{tmp_path}/ontime_rows.parquet")


def test_streams_read_every_part_and_later_ones(spark, folder):
    tables, land_rest = folder
    for land in (lambda: None, land_rest):
        land()
        counts = jobs.stream_yearly_counts(spark, tables)
        batch = trends.yearly_summary(spark, tables).select(*counts.columns)
        assert sorted(counts.collect()) == sorted(batch.collect())
        typed = jobs.stream_ingest_flight_files(spark, tables)
        assert typed.count() == spark.read.parquet(f"{tables}/ontime_rows.parquet").count()
        distinct = jobs.stream_dedupe_flight_rows(spark, tables)
        assert distinct.count() == ingest.dedupe_flight_rows(spark, tables).count()


def test_encrypting_stream_reads_parts_and_seals_once(spark, folder):
    tables, _ = folder
    sealed = jobs.stream_encrypt_new_payloads(spark, tables)
    assert sealed.count() == sealed.select("payload_id").distinct().count() == spark.read.parquet(f"{tables}/payload_files.parquet").count()


def test_digest_tells_microseconds_apart(spark):
    times = [datetime.datetime(2000, 1, 1, 0, 0, 0, k) for k in (1, 2, 2)]
    lines = spark.createDataFrame([(t, None) for t in times], "ingest_ts timestamp_ntz, Year string")
    assert lines.select(jobs.line_digest(lines.columns)).distinct().count() == 2


def test_lines_without_delivery_time_are_kept(spark, tmp_path):
    header = ",".join(c for c in landing.RAW_COLUMNS if c not in ("source_file", "ingest_ts"))
    (tmp_path / "1999.csv").mkdir()
    for part in "ab":
        (tmp_path / "1999.csv" / f"{part}.csv").write_text(header + "\n" + ",".join([f"{part}"] * len(header.split(","))) + "\n")
    lines = landing.scan_yearly_csv(spark, str(tmp_path), [1999], typed=False)
    assert cleaning.latest_versions(lines).count() == 2
    assert {r.period for r in landing.typed_flights(lines).collect()} == {1999}


def test_explained_delay_by_hand(spark):
    rows = [(1999, "A", 10.0, 30.0), (1999, "A", 20.0, 5.0), (1999, "A", 5.0, -3.0), (1999, "A", -1.0, 50.0), (1999, None, 7.0, 0.0),
            (1999, "A", float("nan"), 9.0), (1999, "A", 9.0, float("inf")), (1999, "A", 9.0, None)]
    flights = spark.createDataFrame(rows, "period int, Origin string, DepDelay double, ArrDelay double")
    found = {r.airport: tuple(r)[2:] for r in breakdowns.delay_propagation(flights).collect()}
    assert found == {"A": (3, 35.0, 15.0, 15.0 / 35.0), None: (1, 0.0, 0.0, None)}
