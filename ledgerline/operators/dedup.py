"""Deduplication by key and by whole row, safe under heavy key skew.

Keeping one row per key is a grouped ``min`` over a struct whose field order
encodes the survivor rule.  Unlike ``row_number()`` over a window, the
aggregate runs partially on the map side, so a key that holds a third of all
rows is reduced to one row per map task before the shuffle and never lands
whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

SURVIVOR = "_survivor"
KEY = "_key"


def _descending(c: Column, dtype: DataType) -> Column:
    """A value whose ascending order is the descending order of ``c``."""
    if isinstance(dtype, NumericType):
        return -c
    if isinstance(dtype, DateType):
        return -F.unix_date(c)
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return -F.unix_micros(c.cast("timestamp"))
    if isinstance(dtype, BooleanType):
        return ~c
    if isinstance(dtype, StringType):
        # Negated code points, closed by a terminator above every negated value,
        # so that a longer string with an equal prefix sorts first.
        points = F.transform(F.split(c, ""), lambda ch: -F.ascii(ch))
        return F.concat(F.filter(points, lambda p: p.isNotNull()), F.array(F.lit(1)))
    raise TypeError(f"no descending order for {dtype}")


def order_parts(exprs: Sequence[tuple[Column, DataType, bool]]) -> list[Column]:
    """Struct fields for ``min`` that sort by each expression, nulls last.

    Each entry is (expression, its type, descending?).  Nulls rank last in both
    directions, i.e. "null lowest" for a descending preference.
    """
    parts: list[Column] = []
    for expr, dtype, desc in exprs:
        parts.append(expr.isNull())
        parts.append(_descending(expr, dtype) if desc else expr)
    return parts


def keep_first_per_key(
    df: DataFrame,
    key: Column | str,
    order: Sequence[tuple[Column, DataType, bool]],
    key_name: str | None = None,
) -> DataFrame:
    """One row per non-null key: the first row in ``order`` (see ``order_parts``).

    The output has the key column first (named ``key_name``) followed by all of
    ``df``'s columns as they were, except that a column named like the key is
    replaced by the key value.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    key_name = key_name or (key if isinstance(key, str) else KEY)
    payload_cols = [c for c in df.columns if c != key_name]
    ranked = df.select(
        key_col.alias(KEY),
        F.struct(*[p.alias(f"o{i}") for i, p in enumerate(order_parts(order))], F.struct(*payload_cols).alias("row")).alias(SURVIVOR),
    )
    best = ranked.filter(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.min(SURVIVOR).alias(SURVIVOR))
    out = best.select(F.col(KEY).alias(key_name), *[F.col(f"{SURVIVOR}.row.`{c}`").alias(c) for c in payload_cols])
    return out.select(*df.columns) if key_name in df.columns else out


def contract_order(df: DataFrame, key: str, prefer: Sequence[str]) -> list[tuple[Column, DataType, bool]]:
    """Survivor order of an entity contract: greatest ``prefer`` columns first
    (nulls lowest), then every other column ascending, nulls last."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    order = [(F.col(p), types[p], True) for p in prefer]
    order += [(F.col(c), types[c], False) for c in df.columns if c != key and c not in prefer]
    return order


def count_copies(df: DataFrame, count_name: str = "n_copies") -> DataFrame:
    """One row per distinct whole row with the number of input rows equal to it.

    Grouping treats null as equal to null; the count is combined map-side.
    """
    return df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias(count_name))
