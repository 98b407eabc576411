"""Keyed reads: the repository's get-by-id over any table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import PAD_CHARS


def get_by_id(df: DataFrame, key: str, value: str | None) -> DataFrame:
    """Rows whose ``key`` equals ``value`` trimmed of spaces and tabs, case included.

    A null or empty id always misses and returns an empty frame, never an
    error.  The predicate is a plain column equality, so Parquet scans push it
    down to row-group statistics.
    """
    wanted = None if value is None else value.strip(PAD_CHARS)
    if not wanted:
        return df.filter(F.lit(False))
    return df.filter(F.col(f"`{key}`") == F.lit(wanted))
