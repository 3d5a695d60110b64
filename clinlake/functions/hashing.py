"""Change-detection hash over the tracked columns of a version."""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tracked values are joined with this separator, NULL read as ''.
HASH_SEPARATOR = "||"


def hash_input(columns: Sequence[str | Column]) -> Column:
    """Tracked values joined by ``||``; NULL counts as the empty string and
    the separator is not escaped."""
    parts = [F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit("")) for c in columns]
    return F.concat_ws(HASH_SEPARATOR, *parts)


def record_hash(columns: Sequence[str | Column]) -> Column:
    """Lower-case hex SHA-256 of :func:`hash_input`'s UTF-8 bytes."""
    return F.sha2(hash_input(columns), 256)


def keyed_hash(text: Column, secret: str) -> Column:
    """Hexadecimal HMAC-SHA-256 of a text. Without the secret it can't be computed from the text."""
    key = secret.encode() if len(secret.encode()) <= 64 else sha256(secret.encode()).digest()
    pad = lambda mask: F.lit(bytes(b ^ mask for b in key.ljust(64, b"\0")))
    inner = F.sha2(F.concat(pad(0x36), F.encode(text, "UTF-8")), 256)
    return F.sha2(F.concat(pad(0x5C), F.unhex(inner)), 256)
