"""Replaying dead-lettered messages after the producer corrected them."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.merge import merge_new_keys
from ledgerline.session import scratch_dir
from ledgerline.sinks.tables import path_exists, read_snapshot, write_snapshot
from ledgerline.streaming.consumer import DEAD_LETTER_SCHEMA, LINEAGE, RAW_COLUMNS, ConsumerPaths, read_dead_letters, read_raw_transactions, transaction_index
from ledgerline.streaming.events import TOPIC_COLUMNS, TRANSACTION_COLUMNS, cleaned_transactions, with_reason

PLACE = ["msg_partition", "msg_offset"]
REPORT_COLUMNS = [*PLACE, "old_reason", "reason", "outcome", "transaction_id", "status", "amount"]


def replays_path(paths: ConsumerPaths) -> str:
    return f"{paths.dead_letters}_replayed"


def summaries_path(paths: ConsumerPaths) -> str:
    """Each replay's counts per original reason, a version per replay."""
    return f"{paths.dead_letters}_replay_summary"


def _replayed(spark: SparkSession, paths: ConsumerPaths) -> DataFrame:
    """What earlier replays left of each dead letter: its latest reason, null once it was valid."""
    if not path_exists(spark, replays_path(paths)):
        return spark.createDataFrame([], DEAD_LETTER_SCHEMA)
    return read_snapshot(spark, replays_path(paths))


def open_dead_letters(spark: SparkSession, paths: ConsumerPaths) -> DataFrame:
    """Dead letters that no replay has settled, with their latest reason."""
    earlier = _replayed(spark, paths)
    untouched = read_dead_letters(spark, paths).join(earlier.select(*PLACE), PLACE, "left_anti")
    return untouched.unionByName(earlier.where(F.col("reason").isNotNull())).select(*TOPIC_COLUMNS, "reason")


def replay_dead_letters(spark: SparkSession, paths: ConsumerPaths, fixes: DataFrame) -> DataFrame:
    """Validate the latest fix of each open dead letter and merge the valid ones.

    ``fixes`` has ``msg_partition``, ``msg_offset``, ``fixed_value`` and
    ``fixed_at``.  Returns a row per dead letter: ``stored`` if its transaction
    is new, ``repeat`` if the id was known, ``dead`` if the message is still invalid.

    Stored transactions never change.  The report is written before the merge,
    and the merge skips known ids, so a replay that failed can run again.
    """
    letters = open_dead_letters(spark, paths).persist(StorageLevel.MEMORY_AND_DISK)
    latest = fixes.groupBy(*PLACE).agg(F.max(F.struct("fixed_at", "fixed_value")).alias("fix"))
    corrected = letters.join(latest, PLACE).select(*PLACE, "msg_key", F.col("fix.fixed_value").alias("msg_value"), F.col("fix.fixed_at").alias("published_at"))
    checked = with_reason(corrected).persist(StorageLevel.MEMORY_AND_DISK)

    valid = cleaned_transactions(checked)
    first = valid.groupBy("transaction_id").agg(F.min(F.struct("published_at", *PLACE)).alias("first"))
    known = read_raw_transactions(spark, paths).join(first, "transaction_id", "left_semi").select("transaction_id", F.lit(True).alias("known"))
    is_new = F.col("known").isNull() & (F.struct("published_at", *PLACE) == F.col("first"))
    settled = valid.join(first, "transaction_id").join(known, "transaction_id", "left").withColumn("settled", F.when(is_new, "stored").otherwise("repeat"))
    settled = settled.select(*PLACE, *TRANSACTION_COLUMNS, F.col("published_at").alias("_published_at"), "settled")

    reasons = checked.select(*PLACE, F.col("reason").alias("new_reason"), F.lit(True).alias("fixed"))
    report = letters.withColumnRenamed("reason", "old_reason").join(reasons, PLACE, "left").join(settled, PLACE, "left")
    report = report.withColumn("reason", F.when(F.col("fixed"), F.col("new_reason")).otherwise(F.col("old_reason")))
    report = report.withColumn("outcome", F.when(F.col("reason").isNotNull(), "dead").otherwise(F.col("settled")))
    path = scratch_dir(spark, "replay")
    report.drop("new_reason", "fixed", "settled").write.parquet(path)
    report = spark.read.parquet(path)
    letters.unpersist()
    checked.unpersist()

    added = report.where("outcome = 'stored'").withColumns({"_msg_partition": F.col("msg_partition"), "_msg_offset": F.col("msg_offset")})
    order = [(name, dtype, False) for name, dtype in LINEAGE]
    merge_new_keys(added.select(*RAW_COLUMNS), paths.raw_transactions, "transaction_id", order, index=transaction_index(paths))
    write_snapshot(replay_summary(report).coalesce(1), summaries_path(paths))
    done = _replayed(spark, paths).where(F.col("reason").isNull())
    write_snapshot(done.unionByName(report.select(*TOPIC_COLUMNS, "reason")), replays_path(paths))
    return report.select(*REPORT_COLUMNS)


def replay_summary(report: DataFrame) -> DataFrame:
    """Stored, repeated and still dead messages per original reason."""
    n = lambda outcome: F.count_if(F.col("outcome") == outcome)
    return report.groupBy("old_reason").agg(n("stored").alias("n_stored"), n("repeat").alias("n_repeat"), n("dead").alias("n_dead"))
