"""Reading landed lines keeps generated methods small enough to be compiled."""

from __future__ import annotations

from flightlens.sources import landing


def test_limit_is_set_unless_the_session_has_its_own(spark, data_root):
    ours, theirs = spark.newSession(), spark.newSession()
    theirs.conf.set(landing.METHOD_LIMIT_SETTING, 20000)
    for session in (ours, theirs):
        landing.read_ontime_rows(session, f"{data_root}/sf0.001")
    assert ours.conf.get(landing.METHOD_LIMIT_SETTING) == str(landing.COMPILED_METHOD_BYTES)
    assert theirs.conf.get(landing.METHOD_LIMIT_SETTING) == "20000"
