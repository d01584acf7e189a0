"""Where jobs store results and checkpoints, and how stored tables read back."""

from __future__ import annotations

from flightlens.sources import sinks


def test_store_follows_the_session_setting(spark, tmp_path):
    before = spark.conf.get(sinks.STORE_SETTING, None)
    try:
        spark.conf.set(sinks.STORE_SETTING, str(tmp_path / "store"))
        assert sinks.store_root(spark) == str(tmp_path / "store")
        assert sinks.output_path(spark, "report", "/data/a") != sinks.output_path(spark, "report", "/data/b")
    finally:
        if before is None:
            spark.conf.unset(sinks.STORE_SETTING)
        else:
            spark.conf.set(sinks.STORE_SETTING, before)
    assert sinks.store_root(spark).endswith("/flightlens")


def test_checkpoints_use_the_cluster_folder(spark):
    named = spark.sparkContext.getConf().get(sinks.CHECKPOINT_SETTING)
    assert sinks.checkpoint_base(spark) == named.rstrip("/")
    assert spark.sparkContext.getCheckpointDir() is not None


def test_stored_tables_keep_schema_and_column_order(spark, tmp_path):
    spark.conf.set(sinks.STORE_SETTING, str(tmp_path / "store"))
    try:
        df = spark.createDataFrame([(2001, "A", 1.5), (2002, None, None)], "period int, code string, value double")
        back = sinks.store_and_read(spark, df.select("code", "period", "value"), "t", ("x",), ["period"])
        assert back.columns == ["code", "period", "value"]
        expected = df.select("code", "period", "value")
        assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
        again = sinks.store_and_read(spark, df.limit(1).select("code", "period", "value"), "t", ("x",), ["period"])
        assert again.count() == 1
    finally:
        spark.conf.unset(sinks.STORE_SETTING)


def test_folders_are_filled_without_sorting_whole_rows(spark, tmp_path):
    """A table split by year is written as the rows come, unless the session sets its own limit."""
    spark.conf.unset(sinks.OPEN_FILES_SETTING)
    rows = spark.range(100).selectExpr("id", "cast(id % 7 as int) as period")
    sinks.write_report(rows, f"{tmp_path}/t", partition_by=["period"])
    assert spark.conf.get(sinks.OPEN_FILES_SETTING) == str(sinks.OPEN_FILES)
    spark.conf.set(sinks.OPEN_FILES_SETTING, "3")
    sinks.write_report(rows, f"{tmp_path}/t", partition_by=["period"])
    assert spark.conf.get(sinks.OPEN_FILES_SETTING) == "3"
    spark.conf.unset(sinks.OPEN_FILES_SETTING)
    assert sorted(spark.read.parquet(f"{tmp_path}/t").collect()) == sorted(rows.collect())
