"""Repeatable hash values, identical in every run, task retry and engine.

``hash32(s)`` is the first 8 hex digits of MD5 over the UTF-8 bytes of ``s``,
read as an unsigned 32-bit integer. Unlike ``rand()``, it does not depend on
the partitioning, so a retried task assigns the same buckets.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_digits(value: Column, digits: int = 8) -> Column:
    """Leading ``digits`` hex digits of ``md5(value)`` as a non-negative bigint (null for null)."""
    return F.conv(F.substring(F.md5(value.cast("string")), 1, digits), 16, 10).cast("bigint")


def hash32(value: Column) -> Column:
    return hash_digits(value, 8)


def salt_bucket(value: Column, buckets: int) -> Column:
    """Bucket in ``0..buckets-1`` derived from ``value`` only; null stays null."""
    if buckets < 1:
        raise ValueError("bucket count must be at least 1")
    return hash32(value) % F.lit(int(buckets)).cast("bigint")
