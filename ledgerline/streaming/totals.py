"""Running totals maintained from the stream of stored transactions.

The consumer's raw transactions table is append-only and holds each
transaction once, so reading it as a file stream yields every transaction
exactly once, however often its message was redelivered; the signed rows of
its revisions table move a transaction whose earlier delivery arrived late.  A stateful streaming
aggregation keyed by the report's grouping keeps the totals; its state holds
one row per group (merchants x currencies, or days x currencies), not one per
transaction.  Each trigger loads and saves every partition of it, so there are
only as many as the cluster has cores.  No watermark is used, so a transaction arriving weeks late still
updates its group.  Each trigger writes the complete, current totals as a new
committed snapshot version.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.parse import MONEY, utc_date
from ledgerline.session import adaptive_execution, setting
from ledgerline.sinks.tables import write_snapshot
from ledgerline.streaming.consumer import ConsumerPaths, read_signed_changes


def count_and_amount(df: DataFrame, keys: list[Column]) -> DataFrame:
    """``txn_count`` and the sum of non-null amounts per group, over signed rows.

    Every stored transaction counts +1; a revision adds its new version (+1)
    and removes the one it replaces (-1).  Rows without a ``_sign`` count +1.
    """
    sign = F.col("_sign") if "_sign" in df.columns else F.lit(1)
    return df.groupBy(*keys).agg(
        F.sum(sign).cast("long").alias("txn_count"),
        F.sum(sign * F.col("amount")).alias("_total"),
        F.sum(F.when(F.col("amount").isNotNull(), sign).otherwise(0)).alias("_n_amounts"),
    )


def finish_totals(totals: DataFrame) -> DataFrame:
    """Drop groups whose every transaction moved away; null total when no amount remains."""
    return (
        totals.filter(F.col("txn_count") > 0)
        .withColumn("total_amount", F.when(F.col("_n_amounts") > 0, F.col("_total")).cast(MONEY))
        .drop("_total", "_n_amounts")
    )


def merchant_keys(df: DataFrame) -> tuple[DataFrame, list[Column]]:
    return df.filter(F.col("merchant_id").isNotNull()), [F.col("merchant_id"), F.col("currency")]


def daily_keys(df: DataFrame) -> tuple[DataFrame, list[Column]]:
    return df, [utc_date("txn_ts").alias("txn_date"), F.col("currency")]


def run_running_totals(
    spark: SparkSession,
    paths: ConsumerPaths,
    keys: Callable[[DataFrame], tuple[DataFrame, list[Column]]],
    output_path: str,
    checkpoint: str,
    max_files_per_trigger: int = 1000,
) -> None:
    """Update the totals from newly stored transactions and revisions, until caught up."""
    stream = read_signed_changes(spark, paths, max_files_per_trigger)
    rows, group = keys(stream)
    totals = count_and_amount(rows, group)

    def publish(batch: DataFrame, batch_id: int) -> None:
        with adaptive_execution(batch.sparkSession):
            write_snapshot(finish_totals(batch).hint("rebalance"), output_path)

    writer = totals.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    # A new query keeps this number in its checkpoint; a restarted one goes on with the number it has there.
    with setting(spark, "spark.sql.shuffle.partitions", str(spark.sparkContext.defaultParallelism)):
        query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def batch_totals(stored: DataFrame, keys: Callable[[DataFrame], tuple[DataFrame, list[Column]]]) -> DataFrame:
    """The same totals computed in batch over a stored transactions table."""
    rows, group = keys(stored)
    return finish_totals(count_and_amount(rows, group))
