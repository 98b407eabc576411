"""Bringing an existing warehouse up to date after new transaction messages.

Only days whose transactions changed are computed and written again.  Changed
transactions are found by comparing the stored version of every transaction
named in the messages with its staged row, and are noted in the warehouse
before any table is touched.  The note is cleared once the marts are published,
so a run that stopped anywhere is completed by the next one, whatever messages
that brings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.parse import MONEY
from ledgerline.operators.joins import broadcast_if_small
from ledgerline.plans import warehouse as W
from ledgerline.session import scratch_dir
from ledgerline.sinks.dated import on_days, read_days, replace_days
from ledgerline.sinks.tables import path_exists, read_snapshot, write_snapshot
from ledgerline.streaming.consumer import ConsumerPaths, load_topic_batch, read_raw_transactions
from ledgerline.streaming.events import cleaned_transactions, with_reason

GROUP = ["txn_date", "segment", "currency"]
DAILY_SCHEMA = "txn_date date, segment string, currency string, txn_count long, total_amount decimal(18,2)"
UNFINISHED_SCHEMA = "transaction_id string, txn_date date, old_date date, added boolean"


def _written(df: DataFrame, purpose: str) -> DataFrame:
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def add_messages(spark: SparkSession, messages: DataFrame, warehouse: str) -> DataFrame:
    """Load new messages and update the staging, fact and daily segment tables.

    Returns the daily segment mart with ``txn_added``, the transactions added to
    each group by this run and by a stopped run before it.  The mart is published
    only if its new totals match staging.
    """
    empty = lambda schema: spark.createDataFrame([], schema)
    daily_path, unfinished_path = f"{warehouse}/marts/daily_segment", f"{warehouse}/staging/unfinished_changes"
    stored_daily = read_snapshot(spark, daily_path, empty(DAILY_SCHEMA).schema)
    unfinished = read_snapshot(spark, unfinished_path, empty(UNFINISHED_SCHEMA).schema) if path_exists(spark, unfinished_path) else empty(UNFINISHED_SCHEMA)
    unchanged = stored_daily.withColumn("txn_added", F.lit(0).cast("long"))
    has_messages = not messages.isEmpty()
    if not has_messages and unfinished.isEmpty():
        return unchanged

    paths = ConsumerPaths.under(warehouse)
    if has_messages:
        load_topic_batch(spark, messages, paths)
    named = cleaned_transactions(with_reason(messages)).select("transaction_id").unionByName(unfinished.select("transaction_id"))
    ids, _ = broadcast_if_small(named.distinct())
    current = _written(W.staging_transactions_df(read_raw_transactions(spark, paths).join(ids, "transaction_id", "left_semi")), "named-transactions")

    staging_path, fact_path = f"{warehouse}/staging/transactions", f"{warehouse}/warehouse/fact_transaction"
    staging = read_days(spark, staging_path, current.schema)
    row = lambda df, name: df.select("transaction_id", F.struct(*[c for c in W.STAGING_COLUMNS if c != "transaction_id"]).alias(name))
    before = row(staging.join(ids, "transaction_id", "left_semi"), "before")
    differing = row(current, "now").join(before, "transaction_id", "left").where(~F.col("now").eqNullSafe(F.col("before")))
    found = differing.select("transaction_id", "now.txn_date", F.col("before.txn_date").alias("old_date"), F.col("before").isNull().alias("added"))
    write_snapshot(unfinished.unionByName(found).distinct(), unfinished_path)
    changes = read_snapshot(spark, unfinished_path, unfinished.schema)
    moved = changes.where("NOT added").select(F.col("old_date").alias("txn_date"))
    days = [r.txn_date for r in changes.select("txn_date").unionByName(moved).distinct().collect()]  # calendar days
    if not days:
        return unchanged

    kept_rows = staging.where(on_days(days)).join(ids, "transaction_id", "left_anti")
    staging = replace_days(kept_rows.unionByName(current.where(on_days(days))), staging_path, days, ["transaction_id"]).where(on_days(days))
    accounts, merchants = read_snapshot(spark, f"{warehouse}/warehouse/dim_account"), read_snapshot(spark, f"{warehouse}/raw/merchants")
    fact = replace_days(W.fact_transaction_df(staging, accounts, merchants), fact_path, days, ["transaction_id"]).where(on_days(days))

    renewed = W.daily_segment_df(fact)
    W.assert_mart_totals(W.mart_totals_check_df(staging, W.segment_totals_df(renewed)))
    write_snapshot(stored_daily.where(~on_days(days)).unionByName(renewed), daily_path)
    daily = read_snapshot(spark, daily_path, stored_daily.schema)
    write_snapshot(W.segment_totals_df(daily), f"{warehouse}/marts/segment_totals")
    write_snapshot(empty(UNFINISHED_SCHEMA), unfinished_path)

    new_ids, _ = broadcast_if_small(changes.where("added").select("transaction_id").distinct())
    added = fact.join(new_ids, "transaction_id", "left_semi").groupBy(*GROUP).agg(F.count(F.lit(1)).alias("txn_added"))
    added = added.withColumns({"txn_count": F.lit(0).cast("long"), "total_amount": F.lit(None).cast(MONEY)})
    both = daily.withColumn("txn_added", F.lit(0).cast("long")).unionByName(added)
    return both.groupBy(*GROUP).agg(F.sum("txn_count").alias("txn_count"), F.sum("total_amount").cast(MONEY).alias("total_amount"), F.sum("txn_added").alias("txn_added"))
