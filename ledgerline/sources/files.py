"""Reading the bank's source tables and CSV snapshots.

Source tables are addressed by name inside a folder (``<folder>/<name>.parquet``).
CSV snapshots are read with every column as text and selected by header name,
because an explicit schema binds by position and type inference turns ids such
as ``007`` into numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from ledgerline.functions.parse import FLOAT_RE, INTEGER_RE
from ledgerline.functions.text import MISSING_TOKENS, null_if_token

# CSV dialect of the snapshots: comma-separated, quotes doubled inside quoted fields.
CSV_READ_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A source table by name; Parquet scans prune columns and push filters."""
    return spark.read.parquet(table_path(folder, name))


def read_csv_text(spark: SparkSession, path: str, columns: list[str] | None = None, multiline: bool = False) -> DataFrame:
    """A CSV snapshot with every column as text, optionally selected by header name.

    Fields keep their padding and Unicode form; an empty field reads as null.
    ``multiline`` allows quoted newlines but stops a file from being split
    across tasks, so it is off unless a snapshot needs it.
    """
    df = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", str(multiline).lower()).csv(path)
    if columns is None:
        return df
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"CSV header lacks {missing}; it has {df.columns}")
    return df.select(*[F.col(f"`{c}`") for c in columns])


def infer_csv_types(df: DataFrame) -> DataFrame:
    """Type a text table the way the comparison reads its CSV side.

    Missing-value tokens become null.  A column whose non-null cells are all
    optionally signed digit strings becomes BIGINT, one whose cells are all
    decimal numbers DOUBLE, and any other column stays text, exactly as read.
    One aggregate pass decides the types.
    """
    cols = df.columns
    nulled = df.select(*[null_if_token(F.col(f"`{c}`"), MISSING_TOKENS).alias(c) for c in cols])
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(f"`{c}`")
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.count_if(v.rlike(INTEGER_RE) & v.try_cast("long").isNotNull()).alias(f"i{i}"),
            F.count_if(v.rlike(FLOAT_RE)).alias(f"f{i}"),
        ]
    stats = nulled.agg(*aggs).first()
    out = []
    for i, c in enumerate(cols):
        n, ints, floats = stats[f"n{i}"], stats[f"i{i}"], stats[f"f{i}"]
        v = F.col(f"`{c}`")
        if n > 0 and ints == n:
            out.append(v.cast(LongType()).alias(c))
        elif floats == n:  # all-null columns read as floating point, like a CSV reader's NaN column
            out.append(v.cast("double").alias(c))
        else:
            out.append(v.cast(StringType()).alias(c))
    return nulled.select(*out)


def read_csv_inferred(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """A CSV file or folder with a header row and inferred column types."""
    return infer_csv_types(read_csv_text(spark, path, multiline=multiline))


def write_csv(df: DataFrame, path: str) -> None:
    """Write text columns as UTF-8 CSV with a header, doubling quotes and keeping padding.

    Null is written as an empty field and the empty string as ``""``.
    """
    (
        df.write.mode("errorifexists")
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("encoding", "UTF-8")
        .csv(path)
    )


def spread_partitions(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when its scan has fewer splits.

    A small source (one file with one row group) is read by a single task;
    CPU-heavy steps such as JSON parsing then use one core.  When the scan
    already has at least as many splits as the cluster has cores, as any large
    table does, nothing changes and no shuffle is added.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
