"""Dense 0-based row positions over a whole table, without a single-task window.

``row_number()`` over a window with no ``partitionBy`` moves every row into one
task.  Instead the table is sorted globally (a range-partitioned shuffle),
written to the checkpoint folder so that the sampled range bounds cannot change
between uses, and numbered as

    pos = (rows in all earlier partitions) + (index within the partition)

The per-partition row counts are one small row per partition, so joining them
back by broadcast has a size bound set by the partition count, not the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root

_PART = "_part"
_IDX = "_idx"
_TIE = "_tie"


def sort_columns(columns: Sequence[str | Column], descending: Sequence[bool] | None = None) -> list[Column]:
    """Sort expressions, ascending (or descending) with nulls last."""
    descending = descending or [False] * len(columns)
    out = []
    for c, desc in zip(columns, descending):
        c = F.col(f"`{c}`") if isinstance(c, str) else c
        out.append(c.desc_nulls_last() if desc else c.asc_nulls_last())
    return out


def with_positions(
    df: DataFrame,
    order: Sequence[Column],
    pos_name: str = "pos",
    num_partitions: int | None = None,
) -> DataFrame:
    """``df`` plus a ``LongType`` column numbering rows 0..n-1 in ``order``.

    ``order`` holds sort expressions (e.g. ``col.asc_nulls_last()``).  Rows
    equal in every sort expression take adjacent positions in any order.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    # Rows equal in every sort expression may take any order, so a per-row id
    # breaks their ties: the range partitioner can then split a group of
    # identical rows, however large, across tasks.
    tagged = df.withColumn(_TIE, F.monotonically_increasing_id())
    full_order = [*order, F.col(_TIE).asc()]
    sorted_df = tagged.repartitionByRange(num_partitions, *full_order) if num_partitions else tagged.orderBy(*full_order)
    sorted_df = sorted_df.sortWithinPartitions(*full_order)
    # Reliable checkpoint: fixes the range bounds and the rows of each partition,
    # and survives the loss of an executor.
    frozen = sorted_df.checkpoint(eager=True)
    local = frozen.select("*", F.spark_partition_id().alias(_PART), F.monotonically_increasing_id().alias(_IDX))
    counts = local.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        _PART,
        (F.sum("_n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    # monotonically_increasing_id = (partition index << 33) + index within the partition
    numbered = local.join(F.broadcast(offsets), _PART).select(
        *[F.col(f"`{c}`") for c in df.columns],
        (F.col("_offset") + F.col(_IDX) - F.shiftleft(F.col(_PART).cast("long"), 33)).alias(pos_name),
    )
    return numbered
