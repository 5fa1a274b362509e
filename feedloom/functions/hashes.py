"""Row hashes for comparing wide rows without shuffling or storing their full contents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def digest(*columns: str) -> Column:
    """Return the SHA-256 digest of the given columns. Use it where a hash collision would drop a row."""
    lossless_options = {
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    }
    return F.unhex(F.sha2(F.to_json(F.struct(*columns), lossless_options), 256))


def checksum(*columns: str, seed: int = 0) -> Column:
    """Return a 64-bit hash of the given columns for comparing rows with the same key.

    This is much cheaper than `digest`. Spark's hash skips nulls, so each column's null flag is hashed too.
    """
    return F.xxhash64(F.lit(seed), *columns, *map(F.isnull, columns))
