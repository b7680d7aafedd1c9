"""HMAC-based pseudonymization using built-in Spark expressions."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import concat, sha2, unhex

# Block size of SHA-256 and the two pad bytes of HMAC (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def hmac_sha256(spark: SparkSession, text: Column, secret: str) -> Column:
    """Return the hex-encoded HMAC-SHA256 of ``text``.

    The key is passed to tasks as a row of data rather than a literal, so it never appears in query plans or logs.
    """
    if not secret:
        raise ValueError("The secret must not be empty")
    key = secret.encode()
    if len(key) > _BLOCK_BYTES:
        key = hashlib.sha256(key).digest()

    def build_padded_key(pad: int) -> Column:
        block = bytes(byte ^ pad for byte in key.ljust(_BLOCK_BYTES, b"\0"))
        return spark.createDataFrame(pa.table({"block": [block]})).scalar()

    inner_digest = unhex(
        sha2(concat(build_padded_key(_INNER_PAD), text.cast("binary")), 256)
    )
    return sha2(concat(build_padded_key(_OUTER_PAD), inner_digest), 256)
