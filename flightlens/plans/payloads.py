"""Jobs that encrypt, decrypt, verify and re-key the payload files.

Passwords and salts are parameters; the defaults match the invented values
used by the test fixtures and are not secrets.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.operators import payloads
from flightlens.sources import landing
from flightlens.sources.sinks import output_path, read_back, write_report

# Invented password and salt of the test fixtures.
FIXTURE_PASSWORD = "fixture-passphrase"
FIXTURE_SALT = "fixture-salt"
FIXTURE_NEW_PASSWORD = "fixture-rotated"


def containers_path(spark: SparkSession, tables_dir: str, fmt: str = "gcm") -> str:
    """Where the encryption job stores the containers of a payload table."""
    return output_path(spark, f"payload_containers_{fmt}", tables_dir)


def _encrypt_job(
    spark: SparkSession, tables_dir: str, password: str, salt: str, fmt: str, path: str | None = None
) -> DataFrame:
    files = landing.read_payload_files(spark, tables_dir)
    sealed = payloads.encrypt_payloads(files, password, salt, fmt=fmt)
    path = path or containers_path(spark, tables_dir, fmt)
    write_report(sealed, path)
    return read_back(spark, sealed, path)


def encrypt_payloads(
    spark: SparkSession,
    tables_dir: str,
    password: str = FIXTURE_PASSWORD,
    salt: str = FIXTURE_SALT,
    path: str | None = None,
) -> DataFrame:
    """AES-GCM containers keyed by payload_id, stored as a table; inputs untouched.

    ``path`` overrides where the containers table is stored.
    """
    return _encrypt_job(spark, tables_dir, password, salt, "gcm", path)


def encrypt_payloads_sized_cbc(
    spark: SparkSession, tables_dir: str, password: str = FIXTURE_PASSWORD, salt: str = FIXTURE_SALT
) -> DataFrame:
    """Size-prefixed AES-CBC containers keyed by payload_id, stored as a table."""
    return _encrypt_job(spark, tables_dir, password, salt, "sized_cbc")


def decrypt_stored_payloads(
    spark: SparkSession,
    containers: str,
    password: str = FIXTURE_PASSWORD,
    salt: str = FIXTURE_SALT,
    fmt: str = "gcm",
) -> DataFrame:
    """Restore payloads from a stored containers table and store them.

    Rows whose container fails to open keep a null content; their number is
    stored beside the restored table as ``failed``.
    """
    sealed = spark.read.parquet(containers)
    restored = payloads.decrypt_payloads(sealed, password, salt, fmt=fmt)
    path = f"{containers.rstrip('/')}_restored"
    write_report(restored, path)
    stored = read_back(spark, restored, path)
    write_report(stored.agg(F.count_if(F.col("content").isNull()).alias("failed")), f"{path}_failures")
    return stored


def _finished(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(f"{path}/_SUCCESS").limit(1).collect()
        return True
    except AnalysisException:
        return False


def _content_tag(containers: DataFrame) -> tuple:
    """Row count and order-free checksum, to tell whether two tables hold the same containers."""
    return tuple(containers.agg(F.count("*"), F.bit_xor(F.xxhash64("payload_id", "container"))).first())


def _replace_from_staging(spark: SparkSession, staged: str, containers: str) -> None:
    spark.read.parquet(staged).drop("rotated").write.mode("overwrite").parquet(containers)
    _mark_copied(spark, staged)


def _mark_copied(spark: SparkSession, staged: str) -> None:
    spark.createDataFrame([(True,)], "copied boolean").write.mode("overwrite").parquet(f"{staged}/_copied")


def _finish_interrupted(spark: SparkSession, staged: str, containers: str) -> bool:
    """Complete an earlier rotation that stopped while replacing the table.

    Only a table left without its completion mark is replaced.  One that is
    complete was either not touched yet, already replaced, or written anew
    since; only when it holds the staged containers is the rotation done.
    """
    if not _finished(spark, staged) or _finished(spark, f"{staged}/_copied"):
        return False
    if not _finished(spark, containers):
        _replace_from_staging(spark, staged, containers)
        return True
    if _content_tag(spark.read.parquet(staged)) != _content_tag(spark.read.parquet(containers)):
        return False
    _mark_copied(spark, staged)
    return True


def rotate_stored_payloads(
    spark: SparkSession,
    containers: str,
    old_password: str = FIXTURE_PASSWORD,
    new_password: str = FIXTURE_NEW_PASSWORD,
    salt: str = FIXTURE_SALT,
) -> DataFrame:
    """Re-key a stored GCM containers table and replace it.

    The rotated containers are written in full next to the table first, then
    copied over it.  A run after one that stopped in between completes that
    rotation and returns its result; its report stays.  Staged containers
    never replace a table written after them.  Containers the old password
    cannot open are left as they were and listed in a report.  The stored
    table keeps all its columns; the result is ``(payload_id, container)``.
    """
    staged = f"{containers.rstrip('/')}_rotating"
    if not _finish_interrupted(spark, staged, containers):
        rotated = payloads.rotate_password(spark.read.parquet(containers), old_password, new_password, salt)
        write_report(rotated, staged)
        failed = spark.read.parquet(staged).where(~F.col("rotated")).select("payload_id")
        write_report(failed, f"{containers.rstrip('/')}_not_rotated")
        _replace_from_staging(spark, staged, containers)
    return spark.read.parquet(containers).select("payload_id", "container")


def verify_payload_roundtrip(
    spark: SparkSession, tables_dir: str, password: str = FIXTURE_PASSWORD, salt: str = FIXTURE_SALT
) -> DataFrame:
    """Per payload: SHA-256 and whether encrypt-then-decrypt restores it."""
    return payloads.verify_roundtrip(landing.read_payload_files(spark, tables_dir), password, salt)


VERIFY_PAYLOAD_ROUNDTRIP_SQL = (
    "SELECT payload_id, octet_length(content)::BIGINT AS length, sha256(content) AS sha256, "
    "true AS roundtrip_ok FROM payload_files"
)
