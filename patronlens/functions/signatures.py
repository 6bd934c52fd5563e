"""HMAC signatures computed with Spark's built-in hash function, so message bodies never leave the JVM."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from patronlens.functions.columns import ColumnOrName, as_column

# Block size of SHA-256, and the inner and outer pad bytes of RFC 2104.
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def hmac_sha256_base64(message: ColumnOrName, key: str) -> Column:
    """Return the base64-encoded HMAC-SHA256 of the message's UTF-8 bytes."""
    secret = key.encode()
    if len(secret) > _BLOCK_BYTES:
        secret = hashlib.sha256(secret).digest()

    def hash_with_key(pad: int, data: Column) -> Column:
        padded_key = bytes(byte ^ pad for byte in secret.ljust(_BLOCK_BYTES, b"\0"))
        return F.unhex(F.sha2(F.concat(_hide_from_plan(padded_key), data), 256))

    return F.base64(
        hash_with_key(
            _OUTER_PAD, hash_with_key(_INNER_PAD, as_column(message).cast("binary"))
        )
    )


def _hide_from_plan(secret: bytes) -> Column:
    """Wrap the secret in a scalar subquery. A literal would expose it in query plans and event logs."""
    return (
        SparkSession.active().createDataFrame(pa.table({"secret": [secret]})).scalar()
    )
