"""Exact outcomes for single messages and for deliveries in any order.  All messages are made up for these tests."""

from __future__ import annotations

import datetime as dt
import itertools
from decimal import Decimal

import pytest

from ledgerline.functions.parse import parse_money, parse_percent
from ledgerline.operators.joins import join_dimension
from ledgerline.plans import warehouse
from ledgerline.plans.refresh import refresh_warehouse
from ledgerline.sinks.dated import read_days
from ledgerline.sinks.tables import read_snapshot, write_snapshot
from ledgerline.sources.files import read_source
from ledgerline.streaming import consumer as C
from ledgerline.streaming import totals
from ledgerline.streaming.events import TOPIC_SCHEMA, cleaned_transactions, dead_letter_rows, event_validate, rows_for_sinks, stored_transactions, transaction_clean, with_reason

START = dt.datetime(2024, 3, 1, 12)

MESSAGES = [
    ('{"transaction_id": "T1", "amount": 1.0049999}', None, "1.00"),
    ('{"transaction_id": "T1", "amount": "1.005"}', None, "1.01"),
    ('{"transaction_id": " T1 "}', None, None),
    ('{"transaction_id": "T1"} trailing', "malformed_json", None),
    ('{"transaction_id": "T1"}{"transaction_id": "T2"}', "malformed_json", None),
    ('{"transaction_id": "T1"}, {"transaction_id": "T2"}', "malformed_json", None),
    ('{"transaction_id": "T1"', "malformed_json", None),
    ('["T1"]', "malformed_json", None),
    ("", "malformed_json", None),
    ('{"amount": 1}', "missing_transaction_id", None),
    ('{"transaction_id": null}', "missing_transaction_id", None),
    ('{"transaction_id": 7}', "transaction_id_not_string", None),
    ('{"transaction_id": "  "}', "empty_transaction_id", None),
    ('{"transaction_id": "T1", "amount": "12\\n"}', "bad_amount", None),
    ('{"transaction_id": "T1", "amount": "1,5"}', "bad_amount", None),
    ('{"transaction_id": "T1", "txn_ts": "yesterday"}', "bad_txn_ts", None),
]


def topic(spark, values):
    """Messages from (text, minutes after the start), with offsets in the given order."""
    return spark.createDataFrame([(0, k, None, text, START + dt.timedelta(minutes=minute)) for k, (text, minute) in enumerate(values)], TOPIC_SCHEMA)


def test_each_message_has_its_reason_and_amount(spark):
    messages = topic(spark, [(text, 0) for text, _, _ in MESSAGES])
    reasons = {r.msg_offset: r.reason for r in event_validate(messages).collect()}
    amounts = {r.msg_offset: r.amount for r in transaction_clean(messages).collect()}
    for k, (text, reason, amount) in enumerate(MESSAGES):
        assert reasons[k] == reason, text
        assert amounts.get(k) == (amount and Decimal(amount)), text


def test_sinks_get_the_text_of_invalid_messages_only(spark):
    validated = with_reason(topic(spark, [(text, 0) for text, _, _ in MESSAGES]))
    kept = rows_for_sinks(validated)
    assert {r.msg_offset for r in kept.where("msg_value IS NOT NULL").collect()} == {k for k, (_, reason, _) in enumerate(MESSAGES) if reason}
    for sink in (dead_letter_rows, cleaned_transactions):
        assert sorted(sink(kept).collect(), key=str) == sorted(sink(validated).collect(), key=str)


def test_a_first_load_is_not_searched_for_stored_rows(spark, scratch, monkeypatch):
    """Only a batch with stored ids is joined with them."""
    plans, append = [], C.append

    def noted(df, path):
        plans.append(df._jdf.queryExecution().analyzed().toString())
        append(df, path)

    monkeypatch.setattr(C, "append", noted)
    paths = C.ConsumerPaths.under(scratch)
    messages = topic(spark, [('{"transaction_id": "T1"}', 1), ('{"transaction_id": "T2"}', 2)])
    C.load_topic_batch(spark, messages.where("msg_offset = 0"), paths)
    C.load_topic_batch(spark, messages, paths)
    assert ["LeftAnti" in plan for plan in plans] == [False, True]
    assert sorted(r.transaction_id for r in C.read_raw_transactions(spark, paths).collect()) == ["T1", "T2"]


@pytest.mark.parametrize("order", list(itertools.permutations([1, 2, 3])))
def test_earliest_delivery_wins_in_any_order(spark, scratch, order):
    """The first two deliveries agree, so only their positions can decide against the third."""
    text = {1: '{"transaction_id": "T", "amount": 1, "currency": "EUR", "merchant_id": "M"}', 2: '{"transaction_id": "T", "amount": 2, "currency": "EUR", "merchant_id": "M"}'}
    text[3] = text[1]
    paths = C.ConsumerPaths.under(scratch)
    C.ensure_table(spark, paths.raw_transactions, spark.createDataFrame([], C.RAW_SCHEMA).schema)
    deliveries = topic(spark, [(text[minute], minute) for minute in order])
    for batch in range(3):
        C.process_batch(deliveries.where(f"msg_offset = {batch}"), batch, paths)
    assert C.read_raw_transactions(spark, paths).collect() == stored_transactions(deliveries).collect()
    totals.run_running_totals(spark, paths, totals.merchant_keys, f"{scratch}/totals", f"{scratch}/progress")
    assert [(r.txn_count, r.total_amount) for r in read_snapshot(spark, f"{scratch}/totals").collect()] == [(1, Decimal("1.00"))]


def test_refresh_leaves_the_consumers_tables_alone(spark, scratch, small_dir):
    paths = C.ConsumerPaths.under(scratch)
    messages = read_source(spark, small_dir, "txn_messages")
    messages.limit(400).write.parquet(f"{scratch}/topic/one")
    stream = lambda: C.read_topic_stream(spark, f"{scratch}/topic/*", 10)
    C.run_consumer_until_drained(spark, stream(), paths)
    refresh_warehouse(spark, small_dir, scratch)
    late = [('{"transaction_id": "LATE"}', 1), ("broken", 2)]
    topic(spark, late).withColumn("msg_partition", C.F.lit(99)).write.parquet(f"{scratch}/topic/two")
    C.run_consumer_until_drained(spark, stream(), paths)
    refresh_warehouse(spark, small_dir, scratch)
    dead = C.read_dead_letters(spark, paths)
    assert dead.count() == dead.select("msg_partition", "msg_offset").distinct().count()
    assert dead.where("msg_partition = 99").count() == 1
    staged = read_days(spark, f"{scratch}/staging/transactions", spark.createDataFrame([], "transaction_id string, txn_date date").schema)
    assert staged.where("transaction_id = 'LATE'").count() == 1
    assert staged.count() == staged.select("transaction_id").distinct().count()


def test_numbers_followed_by_a_newline_do_not_parse(spark):
    cells = spark.createDataFrame([("12.00",), ("12.00\n",)], "c string")
    assert [r[0] for r in cells.select(parse_money("c")).collect()] == [Decimal("12.00"), None]
    rates = spark.createDataFrame([("0.07654949",), ("7.65%",), ("7.00004999",)], "c string")
    assert [r[0] for r in rates.select(parse_percent("c")).collect()] == [Decimal("7.6549"), Decimal("7.6500"), Decimal("7.0000")]


def test_join_above_the_broadcast_limit_keeps_every_row(spark):
    """One hot key, keys without a match, and rows without a key."""
    big = spark.createDataFrame([("hot", k) for k in range(60)] + [("b", 60), ("none", 61), (None, 62), (None, 63)], "k string, n int")
    dim = spark.createDataFrame([("hot", "H"), ("b", "B"), ("c", "C")], "k string, name string")
    rows = join_dimension(big, dim, "k", max_broadcast_rows=1, hot_share=0.3).collect()
    assert sorted((r.n, r.name) for r in rows) == [(k, "H") for k in range(60)] + [(60, "B"), (61, None), (62, None), (63, None)]


def test_a_table_without_rows_keeps_its_columns(spark, scratch):
    empty = spark.createDataFrame([], "id string, txn_date date")
    write_snapshot(empty, f"{scratch}/t", ["txn_date"])
    assert dict(read_snapshot(spark, f"{scratch}/t", empty.schema).dtypes) == {"id": "string", "txn_date": "date"}


def test_wrong_totals_fail(spark):
    check = spark.createDataFrame([("EUR", False)], "currency string, matches boolean")
    with pytest.raises(AssertionError):
        warehouse.assert_mart_totals(check)
