"""Reconciliation of two copies of a table: by schema, by position and by key.

Positional comparison follows a pandas-style check: sort both copies the same
way, number the rows and compare the n-th row of each side.  Keyed comparison
is the robust alternative for copies that drifted: rows are matched by key and
each key is labelled ``same``, ``changed``, ``left_only``, ``right_only`` or
``duplicate``.

Every comparison aggregates on the executors; only per-table summary values
(counts, column lists, type families) are brought to the driver to decide
which comparison is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from ledgerline.functions.text import null_if_token
from ledgerline.operators.compare import (
    cell_differs,
    infer_text_families,
    money_text_differs,
    stored_family,
    text_differs,
    typed_by_family,
)
from ledgerline.operators.positions import sort_columns, with_positions


def align_columns(right: DataFrame, left_columns: Sequence[str]) -> DataFrame:
    """``right`` with exactly ``left_columns``, in that order, matched by exact name."""
    missing = [c for c in left_columns if c not in right.columns]
    if missing:
        raise ValueError(f"columns {missing} are missing from the right side {right.columns}")
    return right.select(*[F.col(f"`{c}`") for c in left_columns])


def csv_cells_as_null(df: DataFrame) -> DataFrame:
    """Left-side CSV text with missing-value tokens as null (no trimming)."""
    return df.select(*[null_if_token(F.col(f"`{c}`").cast("string")).alias(c) for c in df.columns])


SCHEMA_COMPARE_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("column_name", StringType()),
        StructField("left_position", IntegerType()),
        StructField("right_position", IntegerType()),
        StructField("left_type", StringType()),
        StructField("right_type", StringType()),
        StructField("same_type", BooleanType()),
    ]
)


def schema_compare(spark: SparkSession, table_name: str, left_csv: DataFrame, right: DataFrame) -> DataFrame:
    """One row per column name on either side, with positions and type families."""
    left_fams = infer_text_families(csv_cells_as_null(left_csv))
    right_fams = {f.name: stored_family(f.dataType) for f in right.schema.fields}
    names = list(left_csv.columns) + [c for c in right.columns if c not in left_csv.columns]
    rows = []
    for name in names:
        lp = left_csv.columns.index(name) + 1 if name in left_csv.columns else None
        rp = right.columns.index(name) + 1 if name in right.columns else None
        lt, rt = left_fams.get(name), right_fams.get(name)
        rows.append((table_name, name, lp, rp, lt, rt, bool(lt is not None and rt is not None and lt == rt)))
    return spark.createDataFrame(rows, SCHEMA_COMPARE_SCHEMA)


def tables_identical(spark: SparkSession, table_name: str, left: DataFrame, right: DataFrame) -> DataFrame:
    """Multiset comparison of two tables as stored, columns matched by name.

    Both sides are tagged, unioned and grouped by every column (null equal to
    null), so one shuffle with map-side combining counts each distinct row on
    each side; repeats of a hot row collapse before the shuffle.
    """
    left_types = {f.name: f.dataType for f in left.schema.fields}
    right_types = {f.name: f.dataType for f in right.schema.fields}
    types_match = set(left_types) == set(right_types) and all(right_types[c] == t for c, t in left_types.items())
    if not types_match:
        schema = "table_name string, types_match boolean, identical boolean, left_extra bigint, right_extra bigint"
        return spark.createDataFrame([(table_name, False, False, None, None)], schema)
    cols = [F.col(f"`{c}`") for c in left.columns]
    tagged = left.select(*cols, F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        align_columns(right, left.columns).select(*cols, F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    per_row = tagged.groupBy(*cols).agg(F.sum("_l").alias("l"), F.sum("_r").alias("r"))
    totals = per_row.agg(
        F.coalesce(F.sum(F.greatest(F.col("l") - F.col("r"), F.lit(0))), F.lit(0)).cast("long").alias("left_extra"),
        F.coalesce(F.sum(F.greatest(F.col("r") - F.col("l"), F.lit(0))), F.lit(0)).cast("long").alias("right_extra"),
    )
    return totals.select(
        F.lit(table_name).alias("table_name"),
        F.lit(True).alias("types_match"),
        ((F.col("left_extra") == 0) & (F.col("right_extra") == 0)).alias("identical"),
        "left_extra",
        "right_extra",
    )


def positional_pairs(left: DataFrame, right: DataFrame, order_columns: Sequence[str]) -> DataFrame:
    """Rows of both sides paired by position after the same sort.

    Both sides are sorted by ``order_columns`` ascending with nulls last and
    numbered from 0; the result has ``pos`` and structs ``l`` and ``r`` holding
    each side's row, one row per position present on both sides.
    """
    order = sort_columns(list(order_columns))
    lp = with_positions(left, order).select("pos", F.struct(*[F.col(f"`{c}`") for c in left.columns]).alias("l"))
    rp = with_positions(right, order).select("pos", F.struct(*[F.col(f"`{c}`") for c in right.columns]).alias("r"))
    return lp.join(rp, "pos")


def positional_text_diff(left: DataFrame, right: DataFrame) -> DataFrame:
    """``pos``, per-column ``<c>_differs`` flags (null unequal to everything),
    and row flags ``differs`` / ``differs_nullsafe``, comparing stored text.

    Both sides are sorted by the left's columns in the left's order.
    """
    right = align_columns(right, left.columns)
    pairs = positional_pairs(left, right, left.columns)
    flags = [text_differs(F.col(f"l.`{c}`"), F.col(f"r.`{c}`"), nullsafe=False).alias(f"{c}_differs") for c in left.columns]
    any_diff = F.greatest(*[text_differs(F.col(f"l.`{c}`"), F.col(f"r.`{c}`"), False) for c in left.columns]) if len(left.columns) > 1 else flags[0]
    any_diff_ns = [text_differs(F.col(f"l.`{c}`"), F.col(f"r.`{c}`"), True) for c in left.columns]
    return pairs.select(
        "pos",
        F.col(f"l.`{left.columns[0]}`").alias("left_id"),
        F.col(f"r.`{left.columns[0]}`").alias("right_id"),
        *flags,
        any_diff.alias("differs"),
        (F.greatest(*any_diff_ns) if len(any_diff_ns) > 1 else any_diff_ns[0]).alias("differs_nullsafe"),
    )


REPORT_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("status", StringType()),
        StructField("left_rows", LongType()),
        StructField("right_rows", LongType()),
        StructField("left_columns", ArrayType(StringType())),
        StructField("right_columns", ArrayType(StringType())),
        StructField("types_match", BooleanType()),
        StructField("n_diff_rows", LongType()),
        StructField("n_diff_rows_nullsafe", LongType()),
    ]
)


def compare_copies(table_name: str, left_csv: DataFrame | None, right: DataFrame | None) -> tuple:
    """One reconciliation report row for a CSV snapshot and its database copy.

    Follows the comparison's gates: a missing side is reported and skipped;
    differing name sets skip the data test; equal lengths are required before
    rows are paired by position.  Only counts and type families reach the
    driver.
    """
    if left_csv is None:
        right_cols = list(right.columns) if right is not None else None
        return (table_name, "missing_left", None, right.count() if right is not None else None, None, right_cols, None, None, None)
    left_cols = list(left_csv.columns)
    left_rows = left_csv.count()
    if right is None:
        return (table_name, "missing_right", left_rows, None, left_cols, None, None, None, None)
    right_cols = list(right.columns)
    right_rows = right.count()
    if set(left_cols) != set(right_cols):
        return (table_name, "schema_mismatch", left_rows, right_rows, left_cols, right_cols, None, None, None)
    left_nulls = csv_cells_as_null(left_csv)
    left_fams = infer_text_families(left_nulls)
    right_fams = {f.name: stored_family(f.dataType) for f in right.schema.fields}
    types_match = all(left_fams[c] == right_fams[c] for c in left_cols)
    if left_rows != right_rows:
        return (table_name, "different", left_rows, right_rows, left_cols, right_cols, types_match, None, None)
    left_typed = left_nulls.select(*[typed_by_family(F.col(f"`{c}`"), left_fams[c]).alias(c) for c in left_cols])
    right_aligned = align_columns(right, left_cols)
    pairs = positional_pairs(left_typed, right_aligned, left_cols)
    strict = [cell_differs(F.col(f"l.`{c}`"), F.col(f"r.`{c}`"), left_fams[c], right_fams[c], False) for c in left_cols]
    safe = [cell_differs(F.col(f"l.`{c}`"), F.col(f"r.`{c}`"), left_fams[c], right_fams[c], True) for c in left_cols]
    row_strict = F.greatest(*strict) if len(strict) > 1 else strict[0]
    row_safe = F.greatest(*safe) if len(safe) > 1 else safe[0]
    counts = pairs.agg(F.count_if(row_strict).alias("d"), F.count_if(row_safe).alias("s")).first()
    identical = types_match and counts["s"] == 0
    if identical:
        return (table_name, "identical", left_rows, right_rows, left_cols, right_cols, True, None, None)
    return (table_name, "different", left_rows, right_rows, left_cols, right_cols, types_match, counts["d"], counts["s"])


def _differs_expr(c: str, left_types: dict, right_types: dict) -> Column:
    lt, rt = left_types[c], right_types[c]
    lcol, rcol = F.col(f"l.`{c}`"), F.col(f"r.`{c}`")
    if isinstance(lt, StringType) and stored_family(rt) in ("integer", "float"):
        return money_text_differs(lcol, rcol)
    if lt == rt:
        return text_differs(lcol, rcol, nullsafe=True)
    return text_differs(lcol.cast("string"), rcol.cast("string"), nullsafe=True)


def keyed_join(left: DataFrame, right: DataFrame, key: str) -> tuple[DataFrame, list[str]]:
    """Both sides grouped by key (null keys left out) and full-outer joined.

    Grouping first leaves one row per key and side, so a key held by many rows
    is combined map-side and the join itself is free of skew.  Returns the
    joined frame (``key_value``, ``lc``, ``rc``, per-column ``d_<c>`` flags) and
    the shared non-key columns.
    """
    shared = [c for c in left.columns if c in right.columns and c != key]
    left_types = {f.name: f.dataType for f in left.schema.fields}
    right_types = {f.name: f.dataType for f in right.schema.fields}

    def side(df: DataFrame, count_name: str, struct_name: str) -> DataFrame:
        return (
            df.filter(F.col(f"`{key}`").isNotNull())
            .groupBy(F.col(f"`{key}`").cast("string").alias("key_value"))
            .agg(F.count(F.lit(1)).alias(count_name), F.first(F.struct(*[F.col(f"`{c}`") for c in shared])).alias(struct_name))
        )

    joined = side(left, "lc", "l").join(side(right, "rc", "r"), "key_value", "full")
    return (
        joined.select(
            "key_value",
            F.coalesce("lc", F.lit(0)).alias("lc"),
            F.coalesce("rc", F.lit(0)).alias("rc"),
            *[_differs_expr(c, left_types, right_types).alias(f"d_{c}") for c in shared],
        ),
        shared,
    )


def keyed_diff(left: DataFrame, right: DataFrame, key: str, table_name: str) -> DataFrame:
    """One row per key on either side with counts, status and changed columns."""
    joined, shared = keyed_join(left, right, key)
    diffs = F.array_compact(F.array(*[F.when(F.col(f"d_{c}"), F.lit(c)) for c in sorted(shared)]))
    status = (
        F.when(F.col("lc") == 0, F.lit("right_only"))
        .when(F.col("rc") == 0, F.lit("left_only"))
        .when((F.col("lc") > 1) | (F.col("rc") > 1), F.lit("duplicate"))
        .when(F.size(diffs) > 0, F.lit("changed"))
        .otherwise(F.lit("same"))
    )
    return joined.select(
        F.lit(table_name).alias("table_name"),
        "key_value",
        F.col("lc").alias("left_count"),
        F.col("rc").alias("right_count"),
        status.alias("status"),
        F.when(status == "changed", diffs).otherwise(F.array().cast(ArrayType(StringType()))).alias("changed_columns"),
    )


def column_drift(left: DataFrame, right: DataFrame, key: str, table_name: str) -> DataFrame:
    """Per shared column, how many keys held once on each side differ in it."""
    joined, shared = keyed_join(left, right, key)
    once = joined.filter((F.col("lc") == 1) & (F.col("rc") == 1))
    agg = once.agg(
        F.count(F.lit(1)).alias("n_compared"),
        *[F.count_if(F.col(f"d_{c}")).alias(f"n_{i}") for i, c in enumerate(shared)],
    )
    per_column = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n_{i}").alias("n_differs")) for i, c in enumerate(shared)])
    )
    return agg.select(F.lit(table_name).alias("table_name"), "n_compared", per_column.alias("x")).select(
        "table_name", "x.column_name", "n_compared", F.col("x.n_differs").cast("long").alias("n_differs")
    )
