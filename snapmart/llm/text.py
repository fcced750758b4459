"""Small helpers that the text operators share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores in front until ``df`` has no such column (names compare without case)."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted


def strings(column: pa.Array) -> list[str]:
    """The texts of an Arrow column; a null counts as an empty text."""
    return column.fill_null("").to_pylist()


def lists(rows: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """An Arrow list column from one array per row."""
    offsets = np.zeros(len(rows) + 1, np.int32)
    np.cumsum([len(r) for r in rows], out=offsets[1:])
    values = np.concatenate(rows) if rows else np.array([])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def about(df: DataFrame, rows: int, *keys: str | Column) -> DataFrame:
    """All of ``df`` if it has at most ``rows`` rows, else about ``rows`` of them, chosen by the hash of ``keys``.

    The choice is the same in every run. It serves to fit models, never to cut a result.
    """
    total = df.count()
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(*keys, F.lit("sample")), F.lit(1 << 30)) < int(rows / total * (1 << 30)))
