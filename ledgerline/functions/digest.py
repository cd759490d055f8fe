"""Seeded, partition-independent digests for reproducible sampling.

The digest of a key is the lower-case hex MD5 of the UTF-8 text '<seed>:<salt>:<key>'.
It depends only on the key, so a pick is the same under any partitioning, any executor
count and any rerun, and the same in every engine that has MD5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_digest(key: Column, seed: int | str, salt: str) -> Column:
    """Lower-case hex MD5 of '<seed>:<salt>:<key>'."""
    return F.md5(F.concat(F.lit(f"{seed}:{salt}:"), key))


def digest_prefix_int(digest: Column, hex_digits: int = 8) -> Column:
    """First hex digits of a digest read as a non-negative integer (bigint)."""
    return F.conv(F.substring(digest, 1, hex_digits), 16, 10).cast("bigint")


def digest_unit(digest: Column) -> Column:
    """First 8 hex digits of a digest as a fraction in [0, 1)."""
    return digest_prefix_int(digest, 8) / F.lit(float(2**32))
