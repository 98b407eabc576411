"""Writing and reading the layered tables as Parquet folders.

Two table shapes are used:

* **Snapshot tables** (raw entities, dimensions, marts) are replaced as a whole
  by each load.  Every load writes a new numbered version folder
  (``snapshot=000001``, ``snapshot=000002`` ...) and readers open the newest
  version whose write committed (Spark's ``_SUCCESS`` marker).  A load that
  fails part-way therefore leaves the previous complete version readable, and
  nothing is deleted or overwritten in place.  Old versions are kept for
  time travel; pruning them is left to the operator of the store.
* **Append tables** (merged raw transactions, dead letters) only grow.

Paths go through the Hadoop file system API, so they work on HDFS and object
stores as well as on a local disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SNAPSHOT_PREFIX = "snapshot="
COMMIT_MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it doesn't exist."""
    p, fs = _fs(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []


def _versions(spark: SparkSession, path: str) -> list[tuple[int, bool]]:
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(SNAPSHOT_PREFIX):
            number = int(name[len(SNAPSHOT_PREFIX):])
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), COMMIT_MARKER)
            found.append((number, bool(fs.exists(marker))))
    return sorted(found)


def clustered_for_partitions(df: DataFrame, partition_by: list[str], cluster_by: list[str] | None = None) -> DataFrame:
    """Group rows by the folder columns before a partitioned write.

    The ``rebalance`` hint hash-partitions on the folder columns, so each
    folder gets few files, and lets adaptive execution split a folder value
    that holds too many rows and merge small ones.  Unlike a range
    repartition it needs no sampling pass over the input.  Rows are sorted by
    ``cluster_by`` within each task so files hold narrow key ranges.
    """
    out = df.hint("rebalance", *partition_by)
    if cluster_by:
        out = out.sortWithinPartitions(*partition_by, *cluster_by)
    return out


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None, cluster_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version of the snapshot table at ``path``."""
    spark = df.sparkSession
    versions = _versions(spark, path)
    number = (versions[-1][0] + 1) if versions else 1
    target = f"{path.rstrip('/')}/{SNAPSHOT_PREFIX}{number:06d}"
    if partition_by:
        df = clustered_for_partitions(df, partition_by, cluster_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def latest_snapshot_path(spark: SparkSession, path: str) -> str:
    committed = [n for n, ok in _versions(spark, path) if ok]
    if not committed:
        raise FileNotFoundError(f"no committed snapshot under {path}")
    return f"{path.rstrip('/')}/{SNAPSHOT_PREFIX}{committed[-1]:06d}"


def read_snapshot(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The newest committed version of a snapshot table.

    ``schema`` is needed where the table may have no rows, or only null partition values.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(latest_snapshot_path(spark, path))


def ensure_table(spark: SparkSession, path: str, schema: StructType, partition_by: list[str] | None = None) -> None:
    """Create an empty append table with ``schema`` if nothing exists at ``path``."""
    if path_exists(spark, path):
        return
    writer = spark.createDataFrame([], schema).write.mode("ignore")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)

