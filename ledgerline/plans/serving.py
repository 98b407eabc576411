"""Answers from the tables of an existing warehouse.  Nothing is loaded, rebuilt or written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.contracts import ENTITIES
from ledgerline.operators.joins import broadcast_if_small
from ledgerline.operators.lookup import get_by_id
from ledgerline.plans.warehouse import mart_read_df
from ledgerline.sinks.dated import read_days
from ledgerline.sinks.tables import read_snapshot


def stored_entity(spark: SparkSession, warehouse: str, entity: str, entity_id: str | None) -> DataFrame:
    """One loaded entity row by its id; the filter reaches the Parquet scan."""
    contract = ENTITIES[entity]
    return get_by_id(read_snapshot(spark, f"{warehouse}/raw/{entity}", contract.typed_schema()), contract.key, entity_id)


def stored_segment_days(spark: SparkSession, warehouse: str, segment: str, start, end) -> DataFrame:
    """One segment's days from the stored daily segment mart, both dates included."""
    return mart_read_df(read_snapshot(spark, f"{warehouse}/marts/daily_segment"), segment, start, end)


def branch_customers(spark: SparkSession, warehouse: str, branch_id: str) -> DataFrame:
    """A branch's customers with their holdings and the date of their last transaction."""
    stored = lambda table, schema: read_snapshot(spark, f"{warehouse}/{table}", spark.createDataFrame([], schema).schema)
    customers = stored("warehouse/dim_customer", "customer_id string, full_name string, segment string, kyc_status string, branch_id string")
    customers = customers.where(F.col("branch_id") == branch_id).drop("branch_id")
    ids, _ = broadcast_if_small(customers.select("customer_id"))
    holdings = stored("marts/customer_portfolio", "customer_id string, n_accounts long, n_cards long, n_loans long").join(ids, "customer_id", "left_semi")
    activity = read_days(spark, f"{warehouse}/warehouse/fact_transaction", spark.createDataFrame([], "customer_id string, txn_date date").schema).join(ids, "customer_id", "left_semi")
    last = activity.groupBy("customer_id").agg(F.max("txn_date").alias("last_txn_date"))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_accounts", "n_cards", "n_loans")]
    return customers.join(holdings, "customer_id", "left").join(last, "customer_id", "left").select("customer_id", "full_name", "segment", "kyc_status", *counts, "last_txn_date")
