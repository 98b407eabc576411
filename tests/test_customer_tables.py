"""Merged customers, customer history, balances, data dictionary and dead-letter replay on small tables.

All rows are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerline.operators.contracts import CUSTOMERS
from ledgerline.plans.customers import TRACKED, merge_sources, versions
from ledgerline.plans.dictionary import describe_columns
from ledgerline.plans.replay import replay_dead_letters, summaries_path
from ledgerline.plans.warehouse import account_balances_df
from ledgerline.sinks.tables import read_snapshot
from ledgerline.streaming.consumer import ConsumerPaths, load_topic_batch, read_raw_transactions
from ledgerline.streaming.events import TOPIC_SCHEMA

DAY = [dt.datetime(2024, 1, d) for d in range(1, 10)]


def customers(spark, rows):
    """Customers from (id, email, segment, updated_at); the other columns are null."""
    full = [(i, None, email, None, None, None, segment, None, None, at) for i, email, segment, at in rows]
    return spark.createDataFrame(full, CUSTOMERS.typed_schema())


def test_snapshot_wins_and_gaps_are_filled(spark):
    snapshot = customers(spark, [("A", "a@x", None, None), ("B", "b@x", "retail", None)])
    database = customers(spark, [("A", "old@x", "retail", None), ("C", "c@x", None, None)])
    found = {r.customer_id: (r.email, r.segment, r.origin, r.filled, r.conflicts) for r in merge_sources(snapshot, database, CUSTOMERS).collect()}
    assert found == {
        "A": ("a@x", "retail", "both", ["segment"], ["email"]),
        "B": ("b@x", "retail", "snapshot", [], []),
        "C": ("c@x", None, "database", ["email"], []),
    }


def test_history_starts_a_version_only_when_a_tracked_value_changes(spark):
    rows = [("A", "1", "retail", None), ("A", "2", "retail", DAY[1]), ("A", "3", "premium", DAY[2]), ("A", "3", "premium", DAY[2]),
            ("A", "4", None, DAY[3]), ("A", "5", None, DAY[4]), ("B", None, None, None)]
    found = sorted((r.customer_id, r.version, r.segment, r.valid_from, r.valid_to, r.is_current) for r in versions(customers(spark, rows), CUSTOMERS, TRACKED).collect())
    assert found == [
        ("A", 1, "retail", None, DAY[2], False),
        ("A", 2, "premium", DAY[2], DAY[3], False),
        ("A", 3, None, DAY[3], None, True),
        ("B", 1, None, None, None, True),
    ]


def test_balances_roll_forward(spark):
    accounts = spark.createDataFrame(
        [("1", "USD", Decimal("10.00"), DAY[2]), ("2", "USD", Decimal("5.00"), None), ("3", "USD", None, DAY[0])],
        "account_id string, currency string, balance decimal(18,2), updated_at timestamp")
    moves = [("1", "USD", "in", "3.00", "completed", DAY[3]), ("1", "USD", "out", "20.00", "completed", DAY[4]), ("1", "USD", "in", "1.00", "completed", DAY[2]),
             ("1", "EUR", "in", "1.00", "completed", DAY[5]), ("1", "USD", "in", "1.00", "failed", DAY[5]), ("2", "USD", "in", "1.00", "completed", DAY[5]),
             ("3", "USD", "in", "1.00", "completed", DAY[5]), ("9", "USD", "in", "1.00", "completed", DAY[5]), ("1", "USD", None, "1.00", "completed", DAY[5])]
    staging = spark.createDataFrame([(a, c, d, Decimal(m), s, t) for a, c, d, m, s, t in moves],
                                    "account_id string, currency string, direction string, amount decimal(18,2), status string, txn_ts timestamp")
    found = {r.account_id: (r.n_since, r.total_in, r.total_out, r.last_txn_ts, r.current_balance) for r in account_balances_df(accounts, staging).collect()}
    zero = Decimal("0.00")
    assert found == {
        "1": (2, Decimal("3.00"), Decimal("20.00"), DAY[4], Decimal("-7.00")),
        "2": (0, zero, zero, None, None),
        "3": (1, Decimal("1.00"), zero, DAY[5], None),
    }


def test_columns_are_described(spark):
    rows = [(" 0.5 ", 0.0, DAY[0]), ("007", -0.0, DAY[0]), ("2024-02-30", float("nan"), None), ("2024-02-29", 1.5, DAY[1]), ("2024-02-29 10:00:00", None, DAY[2]), ("N/A", None, None)]
    full = spark.createDataFrame(rows, "code string, amount double, at timestamp")
    empty = spark.createDataFrame([], "note string")
    found = {(r.table_name, r.column_name): tuple(r)[2:] for r in describe_columns({"t": full, "e": empty}).collect()}
    assert found == {
        ("t", "code"): (1, 6, 1, 5, 1, 1, 1, 19),
        ("t", "amount"): (2, 6, 3, 2, 3, 0, 0, None),
        ("t", "at"): (3, 6, 2, 3, 0, 0, 4, None),
        ("e", "note"): (1, 0, 0, 0, 0, 0, 0, None),
    }


def test_replay_stores_each_corrected_transaction_once(spark, scratch):
    texts = ['{"transaction_id": "T1", "amount": 1}', "broken", '{"amount": 2}', "broken too", "never fixed", '{"transaction_id": 5}']
    paths = ConsumerPaths.under(scratch)
    load_topic_batch(spark, spark.createDataFrame([(0, k, None, text, DAY[0]) for k, text in enumerate(texts)], TOPIC_SCHEMA), paths)
    fix = lambda offset, text, day: (0, offset, text, DAY[day])
    fixes = [fix(1, '{"transaction_id": "T2", "amount": 7}', 2), fix(1, "an older fix", 1), fix(2, '{"transaction_id": "T2", "amount": 8}', 3),
             fix(3, '{"transaction_id": "T1", "amount": 9}', 2), fix(5, '{"transaction_id": ""}', 2), fix(0, "not a dead letter", 2)]
    fixes = spark.createDataFrame(fixes, "msg_partition int, msg_offset long, fixed_value string, fixed_at timestamp")

    report = replay_dead_letters(spark, paths, fixes)
    assert {r.msg_offset: (r.old_reason, r.reason, r.outcome, r.transaction_id) for r in report.collect()} == {
        1: ("malformed_json", None, "stored", "T2"),
        2: ("missing_transaction_id", None, "repeat", "T2"),
        3: ("malformed_json", None, "repeat", "T1"),
        4: ("malformed_json", "malformed_json", "dead", None),
        5: ("transaction_id_not_string", "empty_transaction_id", "dead", None),
    }
    assert {tuple(r) for r in read_snapshot(spark, summaries_path(paths)).collect()} == {("malformed_json", 1, 1, 1), ("missing_transaction_id", 0, 1, 0), ("transaction_id_not_string", 0, 0, 1)}

    again = {r.msg_offset: r.outcome for r in replay_dead_letters(spark, paths, fixes).collect()}
    assert again == {4: "dead", 5: "dead"}
    assert {r.transaction_id: str(r.amount) for r in read_raw_transactions(spark, paths).collect()} == {"T1": "1.00", "T2": "7.00"}


def test_values_of_one_column_do_not_meet_in_one_task(spark):
    rows = spark.range(20).selectExpr("cast(id AS string) AS id")
    described = describe_columns({"t": rows, "empty": rows.limit(0)})
    plan = described._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert sorted((r.table_name, r.n_rows, r.n_distinct, r.max_length) for r in described.collect()) == [("empty", 0, 0, None), ("t", 20, 20, 2)]
