"""Source reconciliation jobs: CSV snapshots against their database copies.

The snapshot tables hold the CSV cells as text; the database copies are named
``<entity>_db`` and keep their stored types.  Only customers and accounts have
database copies, so the other entities report ``missing_right``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import is_blank_key, trim_pad
from ledgerline.operators import reconcile as R
from ledgerline.operators.positions import sort_columns, with_positions
from ledgerline.sinks.tables import path_exists
from ledgerline.sources.files import read_source, table_path

ENTITY_TABLES = ["accounts", "branches", "cards", "customers", "loans", "merchants"]
DB_PAIRS = [("customers", "customer_id"), ("accounts", "account_id")]
SOURCE_TABLES = ENTITY_TABLES + ["accounts_db", "customers_db", "txn_ledger", "txn_messages"]


def _try_read(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """The named table, or None when the source has no such table."""
    if not path_exists(spark, table_path(folder, name)):
        return None
    return read_source(spark, folder, name)


def reconcile_report(spark: SparkSession, csv_dir: str, db_dir: str, tables: list[str] = ENTITY_TABLES, db_suffix: str = "_db") -> DataFrame:
    """One report row per table comparing the CSV snapshot with its database copy.

    Fails before any Spark job when the database source itself is absent; a
    missing table on either side is reported and the other tables go on.
    """
    if not path_exists(spark, db_dir):
        raise FileNotFoundError(f"database source {db_dir} does not exist")

    def compare(table: str) -> tuple:
        return R.compare_copies(table, _try_read(spark, csv_dir, table), _try_read(spark, db_dir, table + db_suffix))

    # Tables are compared concurrently; each comparison's jobs run side by side.
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        rows = list(pool.map(compare, tables))
    return spark.createDataFrame(rows, R.REPORT_SCHEMA)


def reconcile_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    return reconcile_report(spark, source_dir, source_dir)


def schema_compare(spark: SparkSession, source_dir: str) -> DataFrame:
    parts = [
        R.schema_compare(spark, t, read_source(spark, source_dir, t), read_source(spark, source_dir, f"{t}_db"))
        for t, _ in DB_PAIRS
    ]
    return reduce(DataFrame.unionByName, parts)


def row_counts(spark: SparkSession, source_dir: str, tables: list[str] = SOURCE_TABLES) -> DataFrame:
    """Row count of every source table, in one job (Parquet counts come from footers)."""
    parts = [read_source(spark, source_dir, t).select(F.lit(t).alias("table_name")) for t in tables]
    return reduce(DataFrame.unionByName, parts).groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))


def align_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    left = read_source(spark, source_dir, "customers")
    return R.align_columns(read_source(spark, source_dir, "customers_db"), left.columns)


def sort_by_first_column(spark: SparkSession, source_dir: str) -> DataFrame:
    """The accounts database copy numbered in order of its columns, first column first."""
    right = read_source(spark, source_dir, "accounts_db")
    numbered = with_positions(right, sort_columns(right.columns))
    return numbered.select("pos", *right.columns)


def tables_identical(spark: SparkSession, source_dir: str) -> DataFrame:
    parts = [
        R.tables_identical(spark, t, read_source(spark, source_dir, t), read_source(spark, source_dir, f"{t}_db"))
        for t, _ in DB_PAIRS
    ]
    return reduce(DataFrame.unionByName, parts)


def _customer_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.positional_text_diff(read_source(spark, source_dir, "customers"), read_source(spark, source_dir, "customers_db"))


def cell_diff_mask(spark: SparkSession, source_dir: str) -> DataFrame:
    diff = _customer_pairs(spark, source_dir)
    return diff.select("pos", *[c for c in diff.columns if c.endswith("_differs")])


def positional_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    return _customer_pairs(spark, source_dir).select("pos", "left_id", "right_id", "differs", "differs_nullsafe")


def diff_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    left = read_source(spark, source_dir, "customers")
    right = read_source(spark, source_dir, "customers_db")
    left_rows, right_rows = left.count(), right.count()
    pairs = R.positional_text_diff(left, right).agg(
        F.count(F.lit(1)).alias("n_paired"),
        F.count_if("differs").alias("n_diff_rows"),
        F.count_if("differs_nullsafe").alias("n_diff_rows_nullsafe"),
    )
    return pairs.select(
        F.lit(left_rows).cast("long").alias("left_rows"),
        F.lit(right_rows).cast("long").alias("right_rows"),
        "n_paired",
        "n_diff_rows",
        "n_diff_rows_nullsafe",
    )


def keyed_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    parts = [
        R.keyed_diff(read_source(spark, source_dir, t), read_source(spark, source_dir, f"{t}_db"), key, t) for t, key in DB_PAIRS
    ]
    return reduce(DataFrame.unionByName, parts)


def keyed_diff_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return keyed_diff(spark, source_dir).groupBy("table_name", "status").agg(F.count(F.lit(1)).alias("n_keys"))


def column_drift_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    parts = [
        R.column_drift(read_source(spark, source_dir, t), read_source(spark, source_dir, f"{t}_db"), key, t) for t, key in DB_PAIRS
    ]
    return reduce(DataFrame.unionByName, parts)


def key_quality(table_name: str, snapshot: DataFrame) -> DataFrame:
    """Blank keys, distinct keys, keys with several rows and exact repeats of one snapshot.

    The key is the first column trimmed of spaces and tabs.  Two grouped
    passes (by key, by whole row), both combined map-side.
    """
    first = snapshot.columns[0]
    keyed = snapshot.select(F.when(~is_blank_key(first), trim_pad(first)).alias("_k"))
    per_key = keyed.groupBy("_k").agg(F.count(F.lit(1)).alias("_n"))
    key_stats = per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("n_blank_keys"),
        F.count("_k").alias("n_keys"),
        F.count_if(F.col("_k").isNotNull() & (F.col("_n") > 1)).alias("n_repeated_keys"),
    )
    distinct_rows = snapshot.groupBy(*[F.col(f"`{c}`") for c in snapshot.columns]).count().count()
    return key_stats.select(
        F.lit(table_name).alias("table_name"),
        "n_rows",
        "n_blank_keys",
        "n_keys",
        "n_repeated_keys",
        (F.col("n_rows") - F.lit(distinct_rows)).alias("n_exact_repeats"),
    )


def duplicate_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reduce(DataFrame.unionByName, [key_quality(t, read_source(spark, source_dir, t)) for t in ENTITY_TABLES])
