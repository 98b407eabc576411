"""Where an append table holds which keys, so that a merge needn't read the whole table.

The index lists the keys of the table's files, with the name of the file and
any columns a merge compares, in folders by the hash of the key.  A search
reads the folders of its keys, and the keys of files too new to be indexed;
these are taken in together once there are more than ``recent_files``.

The index follows from the files it covers, whoever wrote them, and is
published in one step with their names.  A run that stops half-way leaves
files uncovered, and a search then reads them directly.  If covered files have
gone, as after compaction or erasure, everything is indexed anew.  Folders of
earlier versions stay; pruning them is left to the operator of the store.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerline.sinks.tables import child_names, clustered_for_partitions, path_exists, read_snapshot, write_snapshot

BUCKET = "key_bucket"
BUCKETS = 64
FILE = "file_name"
MOST_LOADS = 16  # indexed portions a search has to look into before they are merged


def bucket_of(key: str) -> Column:
    return F.pmod(F.xxhash64(F.col(f"`{key}`")), F.lit(BUCKETS)).cast("int")


@dataclass(frozen=True)
class KeyIndex:
    """Index of the Parquet table ``table``, kept in the folder ``path``.

    ``schema`` has the key first, then the columns to keep with it.
    """

    table: str
    path: str
    schema: StructType
    recent_files: int = 256

    @property
    def key(self) -> str:
        return self.schema.names[0]

    def _covered(self, spark: SparkSession) -> dict[str, list[str]]:
        """Indexed portions and the files of the table that each covers; none if such a file has gone."""
        portions: dict[str, list[str]] = {}
        if path_exists(spark, f"{self.path}/manifest"):
            for portion, file in read_snapshot(spark, f"{self.path}/manifest").select("portion", "file").collect():
                portions.setdefault(portion, []).append(file)
        gone = {f for files in portions.values() for f in files} - set(self._files(spark))
        return {} if gone else portions

    def _files(self, spark: SparkSession) -> list[str]:
        return sorted(name for name in child_names(spark, self.table) if name.endswith(".parquet"))

    def _keys_of(self, spark: SparkSession, files: list[str]) -> DataFrame:
        rows = spark.read.schema(self.schema).parquet(*[f"{self.table}/{f}" for f in files])
        return rows.select(*self.schema.names, F.col("_metadata.file_name").alias(FILE))

    def _read(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        schema = StructType([*self.schema.fields, StructField(FILE, StringType())])
        return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)

    def _folders(self, spark: SparkSession, portions: list[str], buckets: set[int] | None = None) -> list[str]:
        """Folders of these portions, all or those of some buckets."""
        found = [(portion, name) for portion in portions for name in child_names(spark, f"{self.path}/keys/{portion}") if name.startswith(f"{BUCKET}=")]
        return [f"{self.path}/keys/{portion}/{name}" for portion, name in found if buckets is None or int(name.partition("=")[2]) in buckets]

    def _take_in(self, spark: SparkSession, portions: dict[str, list[str]], files: list[str]) -> dict[str, list[str]]:
        """Index more files; the portions there are then."""
        rows = self._keys_of(spark, files)
        if len(portions) >= MOST_LOADS:
            rows = rows.unionByName(self._read(spark, self._folders(spark, list(portions))))
            files = [*files, *[f for covered in portions.values() for f in covered]]
            portions = {}
        portion = uuid.uuid4().hex[:12]
        clustered_for_partitions(rows.withColumn(BUCKET, bucket_of(self.key)), [BUCKET], [self.key]).write.partitionBy(BUCKET).parquet(f"{self.path}/keys/{portion}")
        portions = {**portions, portion: files}
        listed = [(name, file) for name, covered in portions.items() for file in covered]
        write_snapshot(spark.createDataFrame(listed, "portion string, file string").coalesce(1), f"{self.path}/manifest")
        return portions

    def entries(self, keys: DataFrame, update: bool = True) -> DataFrame:
        """Index rows among which are all those of ``keys``: key, kept columns and ``file_name``.

        ``update`` lets the index take in new files first, if there are many.
        """
        spark = keys.sparkSession
        portions = self._covered(spark)
        covered = {f for files in portions.values() for f in files}
        recent = [f for f in self._files(spark) if f not in covered]
        if update and len(recent) > self.recent_files:
            portions, recent = self._take_in(spark, portions, recent), []
        buckets = {r[0] for r in keys.select(bucket_of(self.key)).distinct().collect()} if portions else set()
        folders = self._folders(spark, list(portions), buckets)
        if not recent:
            return self._read(spark, folders)
        return self._keys_of(spark, recent).unionByName(self._read(spark, folders)) if folders else self._keys_of(spark, recent)

    def files_with(self, keys: DataFrame) -> list[str]:
        """Paths of the table's files that hold any of these few keys; only reads."""
        found = self.entries(keys, update=False).join(F.broadcast(keys), self.key, "left_semi").select(FILE).distinct().collect()
        return sorted(f"{self.table}/{r[0]}" for r in found)
