"""Idempotent merge of a batch into a keyed, append-only Parquet table.

Parquet has no ``MERGE``; the equivalent for "insert when not matched" is

    batch -> one row per key -> left anti join with the stored keys -> append

Only the key column of the target is read (column pruning), and a replayed
batch finds all its keys stored and appends nothing, so the merge can be
retried after any failure.  One writer per table is assumed.

A micro-batch holds a bounded number of keys (the trigger bounds it), so after
a bounded count the batch keys are broadcast and semi-joined against the
stored keys: the stored table is scanned but never shuffled, and only the few
keys found come back to be subtracted.  A batch above the bound (a backfill of
a whole table) uses a shuffled anti join instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from ledgerline.operators.dedup import keep_first_per_key
from ledgerline.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, broadcast_if_small
from ledgerline.sinks.key_index import KeyIndex
from ledgerline.sinks.tables import append, ensure_table


def merge_new_keys(
    batch: DataFrame,
    target_path: str,
    key: str,
    order: Sequence[tuple[str, DataType, bool]] | None = None,
    max_broadcast_keys: int = DEFAULT_MAX_BROADCAST_ROWS,
    index: KeyIndex | None = None,
) -> None:
    """Append the rows of ``batch`` whose key is not yet stored.

    Within the batch one row per key survives, first in ``order`` (column name,
    type, descending?), or the smallest row when no order is given.  Rows
    already stored are kept unchanged.  With an ``index`` of the table, only
    the part of it that can hold the batch's keys is read, not every stored key.
    """
    spark = batch.sparkSession
    ensure_table(spark, target_path, batch.schema)
    types = {f.name: f.dataType for f in batch.schema.fields}
    if order is None:
        order_cols = [(F.col(f"`{c}`"), types[c], False) for c in batch.columns if c != key]
    else:
        order_cols = [(F.col(c), t, d) for c, t, d in order]
    unique = keep_first_per_key(batch.filter(F.col(key).isNotNull()), key, order_cols).persist()
    stored_keys = (index.entries(unique) if index else spark.read.schema(batch.schema).parquet(target_path)).select(key)
    batch_keys, small = broadcast_if_small(unique.select(key), max_broadcast_keys)
    if small:
        seen = stored_keys.join(batch_keys, key, "left_semi")
        new_rows = unique.join(F.broadcast(seen), key, "left_anti")
    else:
        new_rows = unique.join(stored_keys, key, "left_anti")
    append(new_rows.select(*batch.columns), target_path)
    unique.unpersist()
