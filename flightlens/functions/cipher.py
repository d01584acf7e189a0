"""Payload encryption expressions built on Spark's ``aes_encrypt``.

Two container layouts are offered:

* ``gcm``: 12-byte random IV, AES-256-GCM ciphertext, 16-byte tag; a wrong
  key or an altered byte makes decryption return null.
* ``sized_cbc``: 8-byte little-endian plaintext length, 16-byte random IV,
  then AES-256-CBC of the content padded with ASCII spaces to a multiple of
  16 bytes (nothing added when already aligned).  It has no integrity
  check: a wrong key gives garbage of the stored length.

Spark's CBC always uses PKCS padding.  Encryption therefore space-pads
first and cuts off the final all-padding block that PKCS adds.  Decryption
appends a block that PKCS accepts: the encryption of an empty value with the
last ciphertext block as IV is exactly the block that would have followed.

The key is derived once on the driver with PBKDF2 and travels in the plan as
a literal, so plans and event logs of these jobs must be treated as secret.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

# Key derivation of the container formats: PBKDF2-HMAC-SHA256, 100,000 rounds, 32-byte key.
KDF_HASH = "sha256"
KDF_ITERATIONS = 100_000
KEY_BYTES = 32

BLOCK = 16
SIZE_BYTES = 8
GCM_OVERHEAD = 28


def derive_key(password: str | bytes, salt: str | bytes, iterations: int = KDF_ITERATIONS) -> bytes:
    """AES-256 key from a password and salt (UTF-8 when given as text)."""
    if isinstance(password, str):
        password = password.encode("utf-8")
    if isinstance(salt, str):
        salt = salt.encode("utf-8")
    if not salt:
        raise ValueError("a salt is required")
    return hashlib.pbkdf2_hmac(KDF_HASH, password, salt, iterations, KEY_BYTES)


def _bin(value: bytes) -> Column:
    return F.lit(bytearray(value))


def gcm_encrypt(content: Column, key: bytes) -> Column:
    """IV, ciphertext and tag; the IV is random per row."""
    return F.aes_encrypt(content, _bin(key), F.lit("GCM"), F.lit("DEFAULT"))


def gcm_decrypt(container: Column, key: bytes) -> Column:
    """The original bytes, or null when the key or the bytes are wrong."""
    return F.try_aes_decrypt(container, _bin(key), F.lit("GCM"), F.lit("DEFAULT"))


def _le64(n: Column) -> Column:
    """A non-negative bigint as 8 little-endian bytes."""
    h = F.lpad(F.hex(n.cast("bigint")), 2 * SIZE_BYTES, "0")
    pairs = [F.substring(h, 2 * i + 1, 2) for i in range(SIZE_BYTES)]
    return F.unhex(F.concat(*reversed(pairs)))


def _read_le64(b: Column) -> Column:
    h = F.hex(b)
    pairs = [F.substring(h, 2 * i + 1, 2) for i in range(SIZE_BYTES)]
    return F.conv(F.concat(*reversed(pairs)), 16, 10).try_cast("bigint")


def sized_cbc_encrypt(content: Column, key: bytes, iv: Column | None = None) -> Column:
    """Stored size, IV, then CBC of the space-padded content.

    ``iv`` is for known-answer tests only; by default every row draws a
    fresh random IV.
    """
    n = F.octet_length(content)
    padded_len = F.ceil(n / F.lit(BLOCK)).cast("int") * F.lit(BLOCK)
    padded = F.rpad(content, padded_len, _bin(b" "))
    if iv is None:
        enc = F.aes_encrypt(padded, _bin(key), F.lit("CBC"), F.lit("PKCS"))
    else:
        enc = F.aes_encrypt(padded, _bin(key), F.lit("CBC"), F.lit("PKCS"), iv)
    body = enc.substr(F.lit(1), padded_len + F.lit(BLOCK))
    return F.when(content.isNotNull(), F.concat(_le64(n), body))


def sized_cbc_decrypt(container: Column, key: bytes) -> Column:
    """The original bytes: CBC-decrypt after the header and cut to the stored size."""
    total = F.octet_length(container)
    size = _read_le64(container.substr(F.lit(1), F.lit(SIZE_BYTES)))
    iv = container.substr(F.lit(SIZE_BYTES + 1), F.lit(BLOCK))
    body_len = total - F.lit(SIZE_BYTES + BLOCK)
    body = container.substr(F.lit(SIZE_BYTES + BLOCK + 1), body_len)
    last = F.when(body_len > 0, container.substr(total - F.lit(BLOCK - 1), F.lit(BLOCK))).otherwise(iv)
    pad_block = F.aes_encrypt(_bin(b""), _bin(key), F.lit("CBC"), F.lit("PKCS"), last).substr(
        F.lit(BLOCK + 1), F.lit(BLOCK)
    )
    plain = F.try_aes_decrypt(F.concat(iv, body, pad_block), _bin(key), F.lit("CBC"), F.lit("PKCS"))
    well_formed = (total >= SIZE_BYTES + BLOCK) & (body_len % BLOCK == 0) & (size >= 0) & (size <= body_len)
    return F.when(well_formed, plain.substr(F.lit(1), size.cast("int")))


def encrypt(content: Column, key: bytes, fmt: str = "gcm") -> Column:
    if fmt == "gcm":
        return gcm_encrypt(content, key)
    if fmt == "sized_cbc":
        return sized_cbc_encrypt(content, key)
    raise ValueError(f"unknown container format: {fmt}")


def decrypt(container: Column, key: bytes, fmt: str = "gcm") -> Column:
    if fmt == "gcm":
        return gcm_decrypt(container, key)
    if fmt == "sized_cbc":
        return sized_cbc_decrypt(container, key)
    raise ValueError(f"unknown container format: {fmt}")
