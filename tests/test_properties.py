"""Property tests: the parse rule against a plain-Python statement of it,
cipher round trips, and results that must not depend on partitioning."""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flightlens.functions.cipher import decrypt, derive_key, encrypt
from flightlens.functions.parsing import is_numeral, parse_double, parse_flag, parse_int, parse_long
from flightlens.operators import trends
from flightlens.sources import landing

NUMERAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
SPECIAL = re.compile(r"[+-]?(nan|infinity)")


def plain_number(text):
    if text is None or text == "NA":
        return None
    t = text.strip(" ")
    if NUMERAL.fullmatch(t) or SPECIAL.fullmatch(t.lower()):
        return float(t)
    return None


def plain_int(text):
    d = plain_number(text)
    if d is None or not math.isfinite(d) or d != math.floor(d) or not -(2**31) <= d <= 2**31 - 1:
        return None
    return int(d)


def plain_long(text):
    if text is not None and text != "NA" and re.fullmatch(r"[+-]?[0-9]+", text.strip(" ")):
        value = int(text.strip(" "))
        if -(2**63) <= value < 2**63:
            return value
    d = plain_number(text)
    if d is None or not math.isfinite(d) or d != math.floor(d) or not -(2.0**63) <= d < 2.0**63:
        return None
    return int(d)


def plain_flag(text):
    d = plain_number(text)
    if d is None or math.isnan(d) or not -(2**31) - 1 < d < 2**31:
        return None
    return int(d)


# Field texts drawn from the characters that appear in numbers and junk.
field_text = st.one_of(
    st.none(),
    st.sampled_from([
        "NA", "", " 7", "12a", "1,024", "−12", "NaN", "-NAN", "-Infinity", "inf", "+INFINITY", "1e2", "1.0",
        "2", "true", ".5", "1.", "12345678901234567", "+-5", "9223372036854775808",
    ]),
    st.text(alphabet="0123456789.eE+- naifNA,x", max_size=7),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(field_text, min_size=1, max_size=60))
def test_parse_rule_matches_plain_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select(
        "s", parse_double("s").alias("d"), parse_int("s").alias("i"), parse_flag("s").alias("f"),
        parse_long("s").alias("l"),
        is_numeral("s").alias("ok"),
    ).collect()
    for r in rows:
        want = plain_number(r.s)
        if want is None:
            assert r.d is None, r
        elif math.isnan(want):
            assert math.isnan(r.d), r
        else:
            assert r.d == want, r
        assert r.i == plain_int(r.s), r
        assert r.f == plain_flag(r.s), r
        assert r.l == plain_long(r.s), r


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.binary(max_size=70), min_size=1, max_size=20))
def test_cipher_round_trip(spark, payloads):
    key = derive_key("made-up-test-password", "made-up-test-salt")
    df = spark.createDataFrame([(i, bytearray(p)) for i, p in enumerate(payloads)], "id int, c binary")
    for fmt in ("gcm", "sized_cbc"):
        back = df.select("c", decrypt(encrypt(F.col("c"), key, fmt), key, fmt).alias("d")).collect()
        assert all(bytes(r.c) == bytes(r.d) for r in back)


def test_yearly_summary_does_not_depend_on_partitioning(spark, data_root):
    flights = landing.read_typed_flights(spark, f"{data_root}/sf0.001")
    a = sorted(trends.yearly_summary(flights).collect())
    b = sorted(trends.yearly_summary(flights.repartition(7, "Origin")).collect())
    assert [r.asDict() for r in a] == [r.asDict() for r in b]


def test_yearly_flights_add_up_to_the_line_count(spark, data_root):
    raw = landing.read_ontime_rows(spark, f"{data_root}/odd")
    total = trends.flights_per_year(landing.typed_flights(raw)).agg(F.sum("flights")).first()[0]
    assert total == raw.count()
