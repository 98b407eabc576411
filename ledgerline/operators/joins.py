"""Joins of a large, possibly skewed table to a dimension.

``join_dimension`` picks the strategy from measured sizes:

* a dimension with at most ``max_broadcast_rows`` rows is broadcast, so the
  large side is not shuffled at all and its skew does not matter;
* a larger dimension is joined by key with a shuffle, after splitting off the
  hot keys of the large side.  A key is hot when it holds more than
  ``hot_share`` of the rows, so there are at most ``1 / hot_share`` of them;
  their dimension rows (one per key) are broadcast and the rest goes through a
  sort-merge join whose partitions are no longer dominated by one key.

Adaptive query execution's skew-join splitting stays enabled as a second line
of defence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000
DEFAULT_MAX_BROADCAST_BYTES = 256 * 1024 * 1024
DEFAULT_HOT_SHARE = 0.01


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """``df`` marked for broadcast when its rows and its text are within bounds.

    One aggregate, combined in each task, counts both.
    """
    text = [F.coalesce(F.octet_length(f"`{f.name}`"), F.lit(0)) for f in df.schema.fields if isinstance(f.dataType, StringType)]
    rows, size = df.agg(F.count(F.lit(1)), F.sum(sum(text, F.lit(8 * len(df.columns)).cast("long")))).first()
    small = rows <= max_rows and (size or 0) <= DEFAULT_MAX_BROADCAST_BYTES
    return (F.broadcast(df) if small else df), small


def hot_keys(df: DataFrame, key: str, hot_share: float = DEFAULT_HOT_SHARE) -> list:
    """Keys holding more than ``hot_share`` of the rows (at most ``1/hot_share`` keys).

    Counting per key is combined map-side, so the hot keys themselves do not
    skew this pass; only the few hot keys reach the driver.
    """
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n")).persist()
    total = counts.agg(F.sum("_n")).first()[0] or 0
    hot = [r[0] for r in counts.filter(F.col("_n") > total * hot_share).select(key).collect()]
    counts.unpersist()
    return hot


def join_dimension(
    big: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "left",
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    hot_share: float = DEFAULT_HOT_SHARE,
) -> DataFrame:
    """Join ``big`` to ``dim`` (unique in ``key``) on ``key``; see the module notes."""
    dim_side, small = broadcast_if_small(dim, max_broadcast_rows)
    if small:
        return big.join(dim_side, key, how)
    hot = hot_keys(big, key, hot_share)
    # Rows without a key match nothing; an empty dimension gives them its columns without a shuffle.
    keyless = big.filter(F.col(key).isNull()).join(F.broadcast(dim.filter(F.lit(False))), key, how)
    is_hot = F.col(key).isin(hot) if hot else F.lit(False)
    hot_part = big.filter(is_hot).join(F.broadcast(dim.filter(is_hot)), key, how)
    rest = big.filter(F.col(key).isNotNull() & ~is_hot).join(dim.filter(~is_hot), key, how)
    return hot_part.unionByName(rest).unionByName(keyless)
