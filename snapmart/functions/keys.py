"""Stable surrogate keys computed from natural keys.

An id derived from the key itself needs no sequence, no shuffle and no lookup of
earlier ids, so it is the same on a rerun, under any split of the input into
batches, and on every executor.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIT_SEPARATOR = "\x1f"


def stable_id(*parts: Column) -> Column:
    """A 60-bit bigint hash of the key parts.

    Each part is written as ``'v' || text`` or ``'n'`` for NULL and joined with the
    unit separator, so ``('a', NULL)`` and ``(NULL, 'a')`` hash differently
    (``xxhash64`` would skip the NULLs and collide). The id is the first 15 hex
    digits of the MD5 digest.
    """
    encoded = [F.coalesce(F.concat(F.lit("v"), p.cast("string")), F.lit("n")) for p in parts]
    digest = F.md5(F.concat_ws(_UNIT_SEPARATOR, *encoded))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
