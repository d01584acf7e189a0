"""Payload containers: layouts, known answer, wrong keys, rotation."""

from __future__ import annotations

import pytest

import os
import hashlib

from pyspark.sql import functions as F

from flightlens.functions.cipher import derive_key, sized_cbc_encrypt
from flightlens.operators import payloads
from flightlens.plans import payloads as jobs

# Invented password and salt, used only by these tests.
PASSWORD, SALT = "fixture-passphrase", "fixture-salt"

SIZES = [0, 1, 15, 16, 17, 65537]


def sample(spark):
    rows = [(i, bytearray((b"ab \x00 " * 20000)[:n])) for i, n in enumerate(SIZES)]
    rows.append((99, bytearray("trailing spaces   ".encode())))
    return spark.createDataFrame(rows, "payload_id bigint, content binary").withColumn("path", F.lit("p"))


def test_known_answer_vector(spark):
    key = derive_key(PASSWORD, SALT)
    df = spark.createDataFrame([(bytearray(b"1987,LAX,JFK,2500"), bytearray(range(16)))], "c binary, iv binary")
    got = df.select(F.lower(F.hex(sized_cbc_encrypt(F.col("c"), key, F.col("iv"))))).first()[0]
    assert got == (
        "1100000000000000000102030405060708090a0b0c0d0e0f"
        "ee8937d4258e6ebb7d388dff60cbdd897d54154cb3af948069b409160aa79609"
    )


def test_container_lengths_and_round_trip(spark):
    files = sample(spark)
    for fmt, size in (("gcm", lambda n: n + 28), ("sized_cbc", lambda n: 24 + 16 * -(-n // 16))):
        sealed = payloads.encrypt_payloads(files, PASSWORD, SALT, fmt=fmt)
        lengths = {r.payload_id: len(r.container) for r in sealed.collect()}
        originals = {r.payload_id: bytes(r.content) for r in files.collect()}
        assert all(lengths[i] == size(len(originals[i])) for i in originals)
        back = payloads.decrypt_payloads(sealed, PASSWORD, SALT, fmt=fmt)
        assert {r.payload_id: bytes(r.content) for r in back.collect()} == originals


def test_wrong_password(spark):
    files = sample(spark)
    gcm = payloads.decrypt_payloads(payloads.encrypt_payloads(files, PASSWORD, SALT), "wrong", SALT)
    assert all(r.content is None for r in gcm.collect())
    cbc_sealed = payloads.encrypt_payloads(files, PASSWORD, SALT, fmt="sized_cbc")
    cbc = payloads.decrypt_payloads(cbc_sealed, "wrong", SALT, fmt="sized_cbc").collect()
    originals = {r.payload_id: bytes(r.content) for r in files.collect()}
    assert all(len(r.content) == len(originals[r.payload_id]) for r in cbc)


def test_equal_contents_get_different_containers(spark):
    files = spark.createDataFrame([(1, bytearray(b"same")), (2, bytearray(b"same"))], "payload_id bigint, content binary")
    sealed = payloads.encrypt_payloads(files.withColumn("path", F.lit("p")), PASSWORD, SALT).collect()
    assert bytes(sealed[0].container) != bytes(sealed[1].container)


def test_rotation(spark):
    files = sample(spark)
    sealed = payloads.encrypt_payloads(files, PASSWORD, SALT)
    # A made-up corrupted container: 40 bytes that no key can open.
    broken = sealed.withColumn("container", F.when(F.col("payload_id") == 1, F.lit(b"x" * 40)).otherwise(F.col("container")))
    rotated = payloads.rotate_password(broken, PASSWORD, "fixture-rotated", SALT)
    rows = {r.payload_id: r for r in rotated.collect()}
    assert rows[1].rotated is False and bytes(rows[1].container) == b"x" * 40
    opened = payloads.decrypt_payloads(rotated.where("rotated"), "fixture-rotated", SALT).collect()
    originals = {r.payload_id: bytes(r.content) for r in files.collect()}
    assert all(bytes(r.content) == originals[r.payload_id] for r in opened)
    stale = payloads.decrypt_payloads(rotated.where("rotated"), PASSWORD, SALT).collect()
    assert all(r.content is None for r in stale)


def test_verify_roundtrip_reports_digests(spark):
    files = sample(spark)
    rows = payloads.verify_roundtrip(files, PASSWORD, SALT).collect()
    originals = {r.payload_id: bytes(r.content) for r in files.collect()}
    assert all(r.roundtrip_ok for r in rows)
    assert all(r.sha256 == hashlib.sha256(originals[r.payload_id]).hexdigest() for r in rows)


@pytest.fixture
def stored(spark, data_root, tmp_path):
    """A containers table, its path and the original payloads."""
    tables_dir = f"{data_root}/sf0.001"
    containers = str(tmp_path / "containers")
    sealed = jobs.encrypt_payloads(spark, tables_dir, path=containers)
    return sealed, containers, spark.read.parquet(f"{tables_dir}/payload_files.parquet").select("payload_id", "content")


def assert_opens(containers, password, originals):
    opened = payloads.decrypt_payloads(containers, password, SALT)
    assert opened.exceptAll(originals).count() == 0 and originals.exceptAll(opened).count() == 0


def test_rotation_finishes_an_interrupted_copy(spark, stored):
    sealed, containers, originals = stored
    rotated = payloads.rotate_password(sealed, PASSWORD, "fixture-rotated", SALT)
    rotated.write.parquet(f"{containers}_rotating")
    # The earlier run stopped while writing: some rows are there, the completion mark is not.
    spark.read.parquet(f"{containers}_rotating").limit(1).drop("rotated").write.mode("overwrite").parquet(containers)
    os.remove(f"{containers}/_SUCCESS")
    assert_opens(jobs.rotate_stored_payloads(spark, containers, PASSWORD, "fixture-rotated", SALT), "fixture-rotated", originals)
    assert "path" in spark.read.parquet(containers).columns


def test_rotation_replaced_but_not_marked_is_done(spark, stored):
    sealed, containers, originals = stored
    payloads.rotate_password(sealed, PASSWORD, "fixture-rotated", SALT).write.parquet(f"{containers}_rotating")
    spark.read.parquet(f"{containers}_rotating").drop("rotated").write.mode("overwrite").parquet(containers)
    assert_opens(jobs.rotate_stored_payloads(spark, containers, PASSWORD, "fixture-rotated", SALT), "fixture-rotated", originals)


def test_stale_staging_never_replaces_newer_containers(spark, stored):
    sealed, containers, originals = stored
    payloads.rotate_password(sealed.limit(2), PASSWORD, "fixture-rotated", SALT).write.parquet(f"{containers}_rotating")
    assert_opens(jobs.rotate_stored_payloads(spark, containers, PASSWORD, "fixture-rotated", SALT), "fixture-rotated", originals)
    assert spark.read.parquet(f"{containers}_not_rotated").count() == 0
