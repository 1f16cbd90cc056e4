"""Pseudonymisation of personal data with built-in hash functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pseudonym(c: Column | str, key: str, buckets: int = 10000) -> Column:
    """``user_<n>`` where n is the first 15 hex digits of SHA-256(key ':' value),
    read as a number, modulo ``buckets``.  NULL stays NULL.

    The keyed hash is stable across runs and machines.  With few buckets
    distinct values collide, so a pseudonym must never serve as a key.
    """
    col = F.col(c) if isinstance(c, str) else c
    digest = F.sha2(F.concat(F.lit(key), F.lit(":"), col), 256)
    number = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
    return F.when(col.isNotNull(), F.concat(F.lit("user_"), F.pmod(number, F.lit(buckets)).cast("string")))
