"""Reading whole database tables in parallel, disjoint key ranges.

Two readers are provided:

* ``read_jdbc_ranges`` for any JDBC database: the bounds of a numeric column
  are fetched by a pushed-down ``min``/``max`` query, and Spark's JDBC source
  splits the range into ``num_partitions`` strides (the first and last stride
  are open-ended, so rows outside the sampled bounds or with a null key are
  still read exactly once).
* a Python data source, format ``sqlite``, for SQLite database files: each
  partition reads a half-open ``rowid`` range ``[lo, hi)`` on an executor and
  hands Arrow batches to Spark.  Declared column types map to Spark types
  (INTEGER -> BIGINT, REAL -> DOUBLE, TEXT -> STRING, BLOB -> BINARY).  On a
  cluster the file must sit on storage every executor can read.
"""

from __future__ import annotations

import sqlite3
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import BinaryType, DataType, DoubleType, LongType, StringType, StructField, StructType

_ARROW_BATCH_ROWS = 10_000


def sqlite_type(declared: str) -> DataType:
    """Spark type for a SQLite declared type, by SQLite's affinity rules."""
    t = (declared or "").upper()
    if "INT" in t:
        return LongType()
    if any(k in t for k in ("CHAR", "CLOB", "TEXT")) or t == "":
        return StringType()
    if "BLOB" in t:
        return BinaryType()
    return DoubleType()  # REAL, FLOAT, DOUBLE and NUMERIC affinity


def _connect(path: str) -> sqlite3.Connection:
    return sqlite3.connect(f"file:{path}?mode=ro", uri=True)


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


class RowidRange(InputPartition):
    def __init__(self, lo: int, hi: int):
        self.lo = lo
        self.hi = hi


class SQLiteReader(DataSourceReader):
    def __init__(self, options: dict, schema: StructType):
        self.path = options["path"]
        self.table = options["dbtable"]
        self.num_partitions = int(options.get("numPartitions", "4"))
        self.schema = schema

    def partitions(self) -> list[RowidRange]:
        con = _connect(self.path)
        try:
            lo, hi = con.execute(f"SELECT min(rowid), max(rowid) FROM {_quote(self.table)}").fetchone()
        finally:
            con.close()
        if lo is None:
            return [RowidRange(0, 0)]
        span = hi - lo + 1
        step = max(1, -(-span // self.num_partitions))
        return [RowidRange(start, min(start + step, hi + 1)) for start in range(lo, hi + 1, step)]

    def read(self, partition: RowidRange) -> Iterator:
        import pyarrow as pa

        names = [f.name for f in self.schema.fields]
        arrow_schema = pa.schema([(f.name, _arrow_type(f.dataType)) for f in self.schema.fields])
        con = _connect(self.path)
        try:
            cur = con.execute(
                f"SELECT {', '.join(_quote(n) for n in names)} FROM {_quote(self.table)} WHERE rowid >= ? AND rowid < ?",
                (partition.lo, partition.hi),
            )
            while True:
                rows = cur.fetchmany(_ARROW_BATCH_ROWS)
                if not rows:
                    break
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(col), type=arrow_schema.field(i).type) for i, col in enumerate(columns)], schema=arrow_schema
                )
        finally:
            con.close()


def _arrow_type(dtype: DataType):
    import pyarrow as pa

    if isinstance(dtype, LongType):
        return pa.int64()
    if isinstance(dtype, DoubleType):
        return pa.float64()
    if isinstance(dtype, BinaryType):
        return pa.binary()
    return pa.string()


class SQLiteDataSource(DataSource):
    """``spark.read.format("sqlite").option("path", ...).option("dbtable", ...)``."""

    @classmethod
    def name(cls) -> str:
        return "sqlite"

    def schema(self) -> StructType:
        con = _connect(self.options["path"])
        try:
            info = con.execute(f"PRAGMA table_info({_quote(self.options['dbtable'])})").fetchall()
        finally:
            con.close()
        if not info:
            raise ValueError(f"table {self.options['dbtable']} not found in {self.options['path']}")
        return StructType([StructField(row[1], sqlite_type(row[2])) for row in info])

    def reader(self, schema: StructType) -> SQLiteReader:
        return SQLiteReader(dict(self.options), schema)


def read_sqlite_table(spark: SparkSession, path: str, table: str, num_partitions: int = 4) -> DataFrame:
    """A whole SQLite table read in ``num_partitions`` rowid ranges."""
    spark.dataSource.register(SQLiteDataSource)
    return (
        spark.read.format("sqlite")
        .option("path", path)
        .option("dbtable", table)
        .option("numPartitions", str(num_partitions))
        .load()
    )


def read_jdbc_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    num_partitions: int,
    properties: dict[str, str] | None = None,
    identifier_quote: str = '"',
) -> DataFrame:
    """A whole JDBC table read in ``num_partitions`` ranges of a numeric column.

    The column name is quoted (ANSI double quotes by default) in the bounds
    query, as Spark quotes it in the range predicates.
    """
    properties = dict(properties or {})
    column = f"{identifier_quote}{partition_column}{identifier_quote}"
    bounds = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}")
        .options(**properties)
        .load()
        .first()
    )
    lo, hi = bounds[0], bounds[1]
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**properties)
    if lo is None:
        return reader.load()
    return (
        reader.option("partitionColumn", partition_column)
        .option("lowerBound", str(lo))
        .option("upperBound", str(int(hi) + 1))
        .option("numPartitions", str(num_partitions))
        .load()
    )
