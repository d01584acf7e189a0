"""The command-line entry point finds jobs by name and runs them."""

from __future__ import annotations

from flightlens.__main__ import find_job, job_names, main
from flightlens.plans import trends


def test_jobs_are_found_by_name():
    assert find_job("yearly_summary") is trends.yearly_summary
    assert find_job("merge_latest_versions") is None
    names = job_names()
    assert "stream_yearly_counts" in names and "route_components" in names and len(names) >= 70


def test_runs_a_job_into_a_folder(spark, data_root, tmp_path):
    out = tmp_path / "report"
    assert main(["flight_count_trend", f"{data_root}/sf0.001", "--output", str(out)]) == 0
    stored = spark.read.parquet(str(out))
    assert stored.columns == ["period", "flights"] and stored.count() == 22
