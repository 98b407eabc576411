"""A data dictionary: what each column of the source tables holds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, NumericType, StringType, TimestampNTZType, TimestampType

from ledgerline.functions.parse import parse_date, parse_utc_timestamp
from ledgerline.functions.text import clean_cell
from ledgerline.sources.files import read_source

TABLES = ("accounts", "branches", "cards", "customers", "loans", "merchants", "txn_ledger")
# A number as people write it: 0.5 and -12, but not 007, which is a code.
WRITTEN_NUMBER_RE = r"^[+-]?(0|[1-9][0-9]*)(\.[0-9]+)?\z"


def _kind(dtype: DataType) -> str:
    if isinstance(dtype, StringType):
        return "text"
    if isinstance(dtype, NumericType):
        return "number"
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return "timestamp"
    return "date" if isinstance(dtype, DateType) else "other"


def _value(name: str, kind: str):
    """A column's value as text, equal exactly when the values are; null when missing."""
    c = F.col(f"`{name}`")
    if kind == "text":
        return clean_cell(c)
    if kind == "number":
        return F.when(~F.isnan(c.cast("double")), (c + F.lit(0)).cast("string"))  # adding 0 makes -0.0 equal 0.0
    return (F.unix_micros(c.cast("timestamp")) if kind == "timestamp" else c).cast("string")


def describe_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Counts of missing, distinct and number- or date-like values per table and column.

    All tables are counted per column and value in one shuffle, combined in each
    task first, so frequent values cost little and distinct counts are exact.
    """
    columns = [(t, f.name, i + 1, _kind(f.dataType)) for t, df in tables.items() for i, f in enumerate(df.schema.fields)]
    listed = next(iter(tables.values())).sparkSession.createDataFrame(columns, "table_name string, column_name string, position int, kind string")

    def cells(table: str, df: DataFrame) -> DataFrame:
        values = [F.struct(F.lit(p).alias("position"), _value(c, kind).alias("value")) for t, c, p, kind in columns if t == table]
        return df.select(F.lit(table).alias("table_name"), F.explode(F.array(*values)).alias("cell")).select("table_name", "cell.*")

    counted = reduce(DataFrame.unionByName, [cells(t, df) for t, df in tables.items()]).groupBy("table_name", "position", "value").agg(F.count(F.lit(1)).alias("n"))
    # A column without any rows has a count of 0 here.  Broadcasting the columns keeps one column's values from meeting in one task.
    without_rows = listed.select("table_name", "position", F.lit(None).cast("string").alias("value"), F.lit(0).cast("long").alias("n"))
    typed = counted.unionByName(without_rows).join(F.broadcast(listed), ["table_name", "position"])
    text, found = F.col("kind") == "text", F.col("value").isNotNull()
    rows = lambda when: F.coalesce(F.sum(F.when(when, F.col("n"))), F.lit(0)).cast("long")
    like = lambda kind, written: rows(found & ((F.col("kind") == kind) | (text & written)))
    return typed.groupBy("table_name", "column_name", "position").agg(
        rows(F.lit(True)).alias("n_rows"),
        rows(~found).alias("n_missing"),
        F.count("value").alias("n_distinct"),
        like("number", F.col("value").rlike(WRITTEN_NUMBER_RE)).alias("n_numeric"),
        like("date", parse_date("value").isNotNull()).alias("n_date"),
        like("timestamp", parse_utc_timestamp("value").isNotNull()).alias("n_timestamp"),
        F.max(F.when(text, F.length("value"))).alias("max_length"),
    )


def data_dictionary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Describe every column of the entity snapshots and the transaction table."""
    return describe_columns({name: read_source(spark, source_dir, name) for name in TABLES})
