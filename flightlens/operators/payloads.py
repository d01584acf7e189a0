"""Encrypt, decrypt, verify and re-key tables of payload files.

Payloads are rows (for example from ``spark.read.format("binaryFile")``), so
the work spreads over tasks by row.  A single value must fit in task memory
and stay under Spark's 2 GiB value limit.  Inputs are never deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.functions.cipher import decrypt, derive_key, encrypt, gcm_decrypt, gcm_encrypt


def encrypt_payloads(
    df: DataFrame,
    password: str,
    salt: str,
    col: str = "content",
    fmt: str = "gcm",
    keep: tuple[str, ...] = ("payload_id", "path"),
) -> DataFrame:
    """Replace the plaintext column by its container; no plaintext is kept."""
    key = derive_key(password, salt)
    return df.select(*keep, encrypt(F.col(col), key, fmt).alias("container"))


def decrypt_payloads(
    df: DataFrame,
    password: str,
    salt: str,
    col: str = "container",
    fmt: str = "gcm",
    keep: tuple[str, ...] = ("payload_id",),
) -> DataFrame:
    """Restore payload bytes.  A failed GCM check gives null content; the job goes on."""
    key = derive_key(password, salt)
    return df.select(*keep, decrypt(F.col(col), key, fmt).alias("content"))


def verify_roundtrip(df: DataFrame, password: str, salt: str, fmt: str = "gcm") -> DataFrame:
    """Per payload: its SHA-256 and whether encrypt-then-decrypt gives it back."""
    key = derive_key(password, salt)
    restored = decrypt(encrypt(F.col("content"), key, fmt), key, fmt)
    digest = F.sha2(F.col("content"), 256)
    ok = F.coalesce(
        (F.sha2(restored, 256) == digest) & (F.octet_length(restored) == F.octet_length("content")),
        F.lit(False),
    )
    return df.select(
        "payload_id",
        F.octet_length("content").cast("bigint").alias("length"),
        digest.alias("sha256"),
        ok.alias("roundtrip_ok"),
    )


def rotate_password(
    containers: DataFrame, old_password: str, new_password: str, salt: str, col: str = "container"
) -> DataFrame:
    """Re-encrypt GCM containers under a new key.

    Decryption and re-encryption happen in one expression, so plaintext never
    reaches a stored column.  Containers the old key cannot open are kept as
    they were; ``rotated`` tells them apart.  All other columns stay.
    """
    old_key, new_key = derive_key(old_password, salt), derive_key(new_password, salt)
    opened = gcm_decrypt(F.col(col), old_key)
    return containers.withColumns(
        {col: F.coalesce(gcm_encrypt(opened, new_key), F.col(col)), "rotated": opened.isNotNull()}
    )
