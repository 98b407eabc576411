"""Tables kept by day, of which any days can be replaced in one step.

A write puts its days into a new folder and then publishes a new manifest, a
small snapshot table that names the folder of every day.  Readers follow the
newest committed manifest, so they see all days of a write or none, and a
write that fails leaves the table as it was.  Days that didn't change keep
their files.  Old folders stay for readers still at work; pruning them is left
to the operator of the store.

The manifest also holds each day's row count and checksum, by which
``write_changed_days`` leaves days alone whose rows are the same as before.
"""

from __future__ import annotations

import datetime
import uuid
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.sinks.tables import child_names, clustered_for_partitions, path_exists, read_snapshot, write_snapshot

DAY = "txn_date"
NO_DAY = "__HIVE_DEFAULT_PARTITION__"  # the folder Spark gives to rows without a day
MANIFEST_SCHEMA = f"{DAY} date, folder string, row_count long, checksum decimal(38,0)"

Day = datetime.date | None


def on_days(days: list[Day]) -> Column:
    """Rows of these days; the filter is on the folder column, so other folders aren't read."""
    known = F.col(DAY).isin([d for d in days if d is not None])
    return F.coalesce(known, F.lit(False)) | F.col(DAY).isNull() if None in days else F.coalesce(known, F.lit(False))


def day_sums(df: DataFrame) -> DataFrame:
    """Row count and order-independent checksum of each day."""
    content = F.xxhash64(*[F.col(c) for c in sorted(df.columns)]).cast("decimal(20,0)")
    return df.groupBy(DAY).agg(F.count(F.lit(1)).alias("row_count"), F.sum(content).cast("decimal(38,0)").alias("checksum"))


def manifest(spark: SparkSession, path: str) -> dict[Day, tuple[str, int, Decimal]]:
    """Folder, row count and checksum of every day of the table; one entry per calendar day."""
    if not path_exists(spark, f"{path}/manifest"):
        return {}
    rows = read_snapshot(spark, f"{path}/manifest", spark.createDataFrame([], MANIFEST_SCHEMA).schema).collect()
    return {r[DAY]: (r["folder"], r["row_count"], r["checksum"]) for r in rows}


def _read_folders(spark: SparkSession, path: str, folders: dict[Day, str], schema: StructType) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    paths = [f"{path}/files/folder={folder}/{DAY}={NO_DAY if day is None else day}" for day, folder in folders.items()]
    return spark.read.schema(schema).option("basePath", f"{path}/files").parquet(*paths).select(*schema.names)


def read_days(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The newest version of the table."""
    return _read_folders(spark, path, {day: entry[0] for day, entry in manifest(spark, path).items()}, schema)


def replace_days(df: DataFrame, path: str, days: list[Day] | None = None, cluster_by: list[str] | None = None) -> DataFrame:
    """Make the rows of ``df`` the whole content of ``days`` (by default, of all days); returns the new version.

    ``df`` has rows of these days only.  Days that it has no rows for become empty.
    """
    spark = df.sparkSession
    folder = uuid.uuid4().hex[:12]
    rows = clustered_for_partitions(df, [DAY], cluster_by)
    rows.write.partitionBy(DAY).parquet(f"{path}/files/folder={folder}")
    names = [name.partition("=")[2] for name in child_names(spark, f"{path}/files/folder={folder}") if name.startswith(f"{DAY}=")]
    written = {None if name == NO_DAY else datetime.date.fromisoformat(name): folder for name in names}
    entries = {} if days is None else {day: entry for day, entry in manifest(spark, path).items() if day not in days}
    entries |= {r[DAY]: (folder, r["row_count"], r["checksum"]) for r in day_sums(_read_folders(spark, path, written, df.schema)).collect()}
    write_snapshot(spark.createDataFrame([(day, *entry) for day, entry in entries.items()], MANIFEST_SCHEMA).coalesce(1), f"{path}/manifest")
    return read_days(spark, path, df.schema)


def write_changed_days(df: DataFrame, path: str, cluster_by: list[str] | None = None) -> DataFrame:
    """Make ``df`` the whole table, writing only the days that differ from the stored ones; returns the new version."""
    stored = manifest(df.sparkSession, path)
    if not stored:
        return replace_days(df, path, None, cluster_by)
    now = {r[DAY]: (r["row_count"], r["checksum"]) for r in day_sums(df).collect()}
    changed = [day for day in now.keys() | stored.keys() if day not in stored or now.get(day) != stored[day][1:]]
    if not changed:
        return read_days(df.sparkSession, path, df.schema)
    return replace_days(df.where(on_days(changed)), path, changed, cluster_by)
