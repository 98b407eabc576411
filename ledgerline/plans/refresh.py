"""The scheduled refresh: every layer of the warehouse, in order.

    raw entities (six independent loads) and raw transactions (the consumer's
    batch path over the topic)
      -> staging transactions
      -> dimensions (customer, account, card, merchant)
      -> fact transactions
      -> acceptance check: mart totals equal staged totals, else the refresh fails
      -> marts (daily segment, segment totals, merchant daily volume, branch
         monthly activity, account monthly summary, customer portfolio, loan
         book, top merchants, merchant concentration)

Each layer is written as a new committed version and the next layer reads it
back from storage, so lineage never spans layers and a failed refresh leaves
every earlier version readable.  Of the transaction tables, which are kept by
day, only the days that changed are written.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans import warehouse as W
from ledgerline.plans.ingest import ingest_all
from ledgerline.session import scratch_dir
from ledgerline.sinks.dated import write_changed_days
from ledgerline.sinks.tables import path_exists, read_snapshot, write_snapshot
from ledgerline.sources.files import read_source
from ledgerline.streaming.consumer import ConsumerPaths, load_topic_batch, read_raw_transactions

REPORT_SCHEMA = "step int, layer string, table_name string, row_count bigint"


def refresh_warehouse(spark: SparkSession, source_dir: str, warehouse_root: str, messages: DataFrame | None = None) -> list[tuple[str, str, int]]:
    """Run every layer; returns (layer, table, rows) for each table written.

    ``messages`` are the transaction messages to load, by default the whole topic of ``source_dir``.

    Tables of one layer that do not depend on each other are written
    concurrently (one thread per table submitting its Spark jobs); a layer
    starts only when the layers it reads are committed.
    """
    root = warehouse_root.rstrip("/")
    report: list[tuple[str, str, int]] = []
    lock = threading.Lock()

    def publish(df: DataFrame, layer: str, name: str, by_day: bool = False) -> DataFrame:
        path = f"{root}/{layer}/{name}"
        if by_day:
            table = write_changed_days(df, path, W.cluster_key(df))
        else:
            write_snapshot(df, path, cluster_by=W.cluster_key(df))
            table = read_snapshot(spark, path, df.schema)
        rows = table.count()
        with lock:
            report.append((layer, name, rows))
        return table

    def run_all(tasks: dict[str, Callable[[], DataFrame]]) -> dict[str, DataFrame]:
        with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
            futures = {name: pool.submit(task) for name, task in tasks.items()}
            return {name: f.result() for name, f in futures.items()}

    paths = ConsumerPaths.under(root)
    with ThreadPoolExecutor(max_workers=2) as pool:
        loads_future = pool.submit(ingest_all, spark, source_dir, root)
        # Where the streaming consumer runs, it alone writes the transactions.
        consumed = path_exists(spark, paths.checkpoint)
        topic = read_source(spark, source_dir, "txn_messages") if messages is None else messages
        topic_future = None if consumed else pool.submit(load_topic_batch, spark, topic, paths)
        loads = loads_future.result()
        if topic_future:
            topic_future.result()
    failed = {name: r for name, r in loads.items() if isinstance(r, Exception)}
    if failed:
        raise RuntimeError(f"entity loads failed: {failed}")
    raw = {}
    for name, result in sorted(loads.items()):
        raw[name] = read_snapshot(spark, result.raw_path)
        report.append(("raw", name, result.loaded_rows))
    raw_txn = read_raw_transactions(spark, paths)
    report.append(("raw", "transactions", raw_txn.count()))

    second = run_all(
        {
            "staging": lambda: publish(W.staging_transactions_df(raw_txn), "staging", "transactions", by_day=True),
            "dim_customer": lambda: publish(W.dim_customer_df(raw["customers"], raw["branches"]), "warehouse", "dim_customer"),
            "dim_account": lambda: publish(W.dim_account_df(raw["accounts"], raw["customers"], raw["branches"]), "warehouse", "dim_account"),
            "dim_card": lambda: publish(W.dim_card_df(raw["cards"], raw["accounts"]), "warehouse", "dim_card"),
            "dim_merchant": lambda: publish(W.dim_merchant_df(raw["merchants"]), "warehouse", "dim_merchant"),
        }
    )
    staging = second["staging"]
    fact = publish(W.fact_transaction_df(staging, second["dim_account"], raw["merchants"]), "warehouse", "fact_transaction", by_day=True)

    # Readers see no mart of a load whose totals are wrong.
    W.assert_mart_totals(W.mart_totals_check_df(staging, W.segment_totals_df(W.daily_segment_df(fact))))
    daily = publish(W.daily_segment_df(fact), "marts", "daily_segment")
    run_all(
        {
            "segment_totals": lambda: publish(W.segment_totals_df(daily), "marts", "segment_totals"),
            "merchant_daily_volume": lambda: publish(W.merchant_daily_volume_df(fact), "marts", "merchant_daily_volume"),
            "branch_monthly_activity": lambda: publish(W.branch_monthly_activity_df(fact), "marts", "branch_monthly_activity"),
            "account_monthly_summary": lambda: publish(W.account_monthly_summary_df(staging), "marts", "account_monthly_summary"),
            "customer_portfolio": lambda: publish(
                W.customer_portfolio_df(raw["customers"], raw["accounts"], raw["cards"], raw["loans"]), "marts", "customer_portfolio"
            ),
            "loan_book_by_product": lambda: publish(W.loan_book_by_product_df(raw["loans"]), "marts", "loan_book_by_product"),
            "top_merchants_by_month": lambda: publish(W.top_merchants_by_month_df(fact), "marts", "top_merchants_by_month"),
            "merchant_concentration": lambda: publish(W.merchant_concentration_df(staging), "marts", "merchant_concentration"),
        }
    )

    return report


def refresh_warehouse_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the whole refresh into a new warehouse folder; one report row per table written."""
    report = refresh_warehouse(spark, source_dir, scratch_dir(spark, "warehouse"))
    rows = [(i + 1, layer, name, rows) for i, (layer, name, rows) in enumerate(report)]
    return spark.createDataFrame(rows, REPORT_SCHEMA)
