"""The transaction consumer on a small made-up topic with every kind of fault."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.streaming import consumer as C
from ledgerline.streaming import totals as T
from ledgerline.streaming.events import TOPIC_SCHEMA, event_validate, stored_transactions, with_reason


def _msg(n: int) -> str:
    # Made-up transaction messages; ids, accounts and amounts are invented for the test.
    body = {
        "transaction_id": f" TX{n:012d}\t",
        "account_id": f"{n % 7:012d}",
        "merchant_id": "MC000042" if n % 2 else None,
        "txn_type": "purchase",
        "channel": "pos",
        "amount": 10.005 + n,
        "currency": "VND" if n % 3 else "USD",
        "status": "completed",
        "txn_ts": f"2024-01-{1 + n % 28:02d}T10:00:00.123456Z",
        "description": "" if n % 5 == 0 else "shop",
    }
    if n % 100 == 1:
        return json.dumps(body)[:40]
    if n % 100 == 2:
        body.pop("transaction_id")
    if n % 100 == 3:
        body["transaction_id"] = None
    if n % 100 == 4:
        body["transaction_id"] = n
    if n % 100 == 5:
        body["transaction_id"] = "  "
    if n % 100 == 6:
        body["amount"] = "abc"
    if n % 100 == 7:
        body["txn_ts"] = "yesterday"
    if n % 100 == 8:
        body["amount"] = "12.50"
        body["extra"] = {"nested": True}
    if n % 100 == 9:
        return '{"transaction_id": "TX1", "transaction_id": "TX2"}'
    return json.dumps(body)


def _topic(spark, folder: str, n: int = 300, segments: int = 4):
    base = dt.datetime(2024, 1, 1)
    rows = []
    offset = 0
    for i in range(n):
        copies = 1 + (i % 10 == 0) + (i % 20 == 5)
        for c in range(copies):
            published = base + dt.timedelta(minutes=i + 60 * 24 * 30 * (i % 50 == 0) + 7 * c)
            rows.append((i % 3, offset, None if i % 11 == 0 else f"TX{i:012d}", _msg(i), published))
            offset += 1
    df = spark.createDataFrame(rows, TOPIC_SCHEMA)
    df.repartition(segments).write.parquet(folder)
    return spark.read.parquet(folder)


def test_validation_reasons(spark, scratch):
    topic = _topic(spark, os.path.join(scratch, "topic"))
    reasons = {r.msg_offset: r.reason for r in event_validate(topic).collect()}
    by_value = {r.msg_offset: r.msg_value for r in topic.collect()}
    for offset, reason in reasons.items():
        value = by_value[offset]
        if value.startswith('{"transaction_id": "TX1", "transaction_id"'):
            assert reason == "malformed_json"
    assert set(reasons.values()) == {None, "malformed_json", "missing_transaction_id", "transaction_id_not_string", "empty_transaction_id", "bad_amount", "bad_txn_ts"}


def test_fields_that_hold_objects_or_have_other_types(spark):
    # Messages made up for the test.
    bodies = ['{"transaction_id": {"a": 1}}', '{"transaction_id": "T1", "amount": [1]}', '[{"transaction_id": "T2"}]', '{"transaction_id": "T3", "amount": 1.50, "description": {"b": [1, null]}}']
    topic = spark.createDataFrame([(0, i, None, body, dt.datetime(2024, 1, 1)) for i, body in enumerate(bodies)], TOPIC_SCHEMA)
    fields = with_reason(topic).select("reason", "_type_amount", "_text_amount", "_text_description").orderBy("msg_offset").collect()
    assert [r.reason for r in fields] == ["transaction_id_not_string", "bad_amount", "malformed_json", None]
    assert fields[3]._type_amount.startswith("DECIMAL") and fields[3]._text_amount == "1.5"
    assert fields[3]._text_description == '{"b":[1,null]}'


def test_stream_equals_batch_also_after_restarts(spark, scratch):
    topic = _topic(spark, os.path.join(scratch, "topic"))
    expected = stored_transactions(topic)
    paths = C.ConsumerPaths.under(os.path.join(scratch, "run"))
    stream = C.read_topic_stream(spark, os.path.join(scratch, "topic"), max_files_per_trigger=1)

    class Stop:
        def __init__(self, at):
            self.at, self.done = at, False

        def __call__(self, batch_id):
            if batch_id == self.at and not self.done:
                self.done = True
                raise RuntimeError("made-up crash")

    for hooks in (C.BatchHooks(before_batch=Stop(1)), C.BatchHooks(after_dead_letters=Stop(2))):
        with pytest.raises(Exception):
            C.run_consumer_until_drained(spark, stream, paths, hooks)
    C.run_consumer_until_drained(spark, stream, paths)
    got = C.read_raw_transactions(spark, paths)
    assert got.count() == got.select("transaction_id").distinct().count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    dead = C.read_dead_letters(spark, paths)
    invalid = event_validate(topic).filter(~F.col("is_valid"))
    assert dead.count() == invalid.count()
    assert dead.select("msg_partition", "msg_offset").distinct().count() == dead.count()
    cleaned_amount = got.filter(F.col("transaction_id") == "TX000000000008").first().amount
    assert str(cleaned_amount) == "12.50"
    assert got.filter(F.col("description").isNull()).count() > 0


def test_files_follow_the_size_of_batches_not_shuffle_partitions(spark, scratch):
    _topic(spark, os.path.join(scratch, "topic"))
    paths = C.ConsumerPaths.under(os.path.join(scratch, "run"))
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        C.run_consumer_until_drained(spark, C.read_topic_stream(spark, os.path.join(scratch, "topic")), paths)
        T.run_running_totals(spark, paths, T.merchant_keys, f"{scratch}/totals/t", f"{scratch}/totals/cp")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    files = lambda folder: sum(name.endswith(".parquet") for _, _, names in os.walk(folder) for name in names)
    batches = 4
    assert files(paths.raw_transactions) <= 4 * batches + 4  # and those of the empty table
    assert files(paths.revisions) <= 4 * batches + 4
    assert files(f"{scratch}/totals/t") <= 4 * batches


def test_running_totals_keep_no_more_state_partitions_than_cores(spark, scratch):
    _topic(spark, f"{scratch}/topic", n=60, segments=1)
    paths = C.ConsumerPaths.under(f"{scratch}/run")
    C.run_consumer_until_drained(spark, C.read_topic_stream(spark, f"{scratch}/topic"), paths)
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        T.run_running_totals(spark, paths, T.merchant_keys, f"{scratch}/totals/t", f"{scratch}/totals/cp")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    stores = [name for name in os.listdir(f"{scratch}/totals/cp/state/0") if name.isdigit()]
    assert 0 < len(stores) <= spark.sparkContext.defaultParallelism


def test_running_totals_equal_batch(spark, scratch):
    _topic(spark, os.path.join(scratch, "topic"))
    paths = C.ConsumerPaths.under(os.path.join(scratch, "run"))
    C.run_consumer_until_drained(spark, C.read_topic_stream(spark, os.path.join(scratch, "topic")), paths)
    out = os.path.join(scratch, "totals")
    T.run_running_totals(spark, paths, T.merchant_keys, out + "/t", out + "/cp", max_files_per_trigger=1)
    from ledgerline.sinks.tables import read_snapshot

    got = read_snapshot(spark, out + "/t")
    expected = T.batch_totals(C.read_raw_transactions(spark, paths), T.merchant_keys).select(*got.columns)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    # Replaying with nothing new leaves the totals unchanged.
    T.run_running_totals(spark, paths, T.merchant_keys, out + "/t", out + "/cp", max_files_per_trigger=1)
    assert read_snapshot(spark, out + "/t").exceptAll(expected).count() == 0


def test_earlier_delivery_in_a_later_batch_wins(spark, scratch):
    # Made-up messages: TX1's earliest publication (a correction of merchant and
    # amount) sits in a segment that is consumed after the later one.
    topic = os.path.join(scratch, "topic")

    def body(tid, merchant, amount):
        return json.dumps({"transaction_id": tid, "account_id": "A1", "merchant_id": merchant, "txn_type": "purchase",
                           "channel": "pos", "amount": amount, "currency": "VND", "status": "completed",
                           "txn_ts": "2024-01-05T10:00:00Z", "description": None})

    later = [(0, 10, "TX1", body("TX1", "M1", 5), dt.datetime(2024, 1, 5, 12)),
             (0, 11, "TX2", body("TX2", "M1", 3), dt.datetime(2024, 1, 5, 12))]
    earlier = [(1, 3, "TX1", body("TX1", "M2", 7), dt.datetime(2024, 1, 5, 11)),
               (1, 4, "TX2", body("TX2", "M1", 3), dt.datetime(2024, 1, 5, 11))]
    for i, rows in enumerate((later, earlier)):
        folder = os.path.join(topic, f"seg{i}")
        spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.parquet(folder)
        for name in os.listdir(folder):
            os.utime(os.path.join(folder, name), (1_700_000_000 + i * 100, 1_700_000_000 + i * 100))
    files = [os.path.join(topic, d, f) for d in sorted(os.listdir(topic)) for f in os.listdir(os.path.join(topic, d)) if f.endswith(".parquet")]
    flat = os.path.join(scratch, "flat")
    os.makedirs(flat)
    for i, f in enumerate(files):
        target = os.path.join(flat, f"part-{i}.parquet")
        os.link(f, target)
        os.utime(target, (1_700_000_000 + i * 100, 1_700_000_000 + i * 100))
    paths = C.ConsumerPaths.under(os.path.join(scratch, "run"))
    stream = C.read_topic_stream(spark, flat, max_files_per_trigger=1)

    class StopBeforeRevisions:
        done = False

        def __call__(self, batch_id):
            if batch_id == 1 and not self.done:
                self.done = True
                raise RuntimeError("made-up crash")

    with pytest.raises(Exception):
        C.run_consumer_until_drained(spark, stream, paths, C.BatchHooks(after_dead_letters=StopBeforeRevisions()))
    C.run_consumer_until_drained(spark, stream, paths)
    got = {r.transaction_id: (r.merchant_id, str(r.amount)) for r in C.read_raw_transactions(spark, paths).collect()}
    assert got == {"TX1": ("M2", "7.00"), "TX2": ("M1", "3.00")}
    expected = stored_transactions(spark.read.parquet(flat))
    assert C.read_raw_transactions(spark, paths).exceptAll(expected).count() == 0
    out = os.path.join(scratch, "totals")
    T.run_running_totals(spark, paths, T.merchant_keys, out + "/t", out + "/cp", max_files_per_trigger=1)
    from ledgerline.sinks.tables import read_snapshot

    totals = {r.merchant_id: (r.txn_count, str(r.total_amount)) for r in read_snapshot(spark, out + "/t").collect()}
    assert totals == {"M1": (1, "3.00"), "M2": (1, "7.00")}


def test_kafka_records_map_to_the_topic_columns(spark, scratch):
    topic = _topic(spark, os.path.join(scratch, "topic"), n=120)
    # Rows shaped like Spark's Kafka source: binary key and value, topic name, timestamp type.
    kafka = topic.select(
        F.col("msg_key").cast("binary").alias("key"),
        F.col("msg_value").cast("binary").alias("value"),
        F.lit("transactions").alias("topic"),
        F.col("msg_partition").alias("partition"),
        F.col("msg_offset").alias("offset"),
        F.col("published_at").alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    mapped = C.from_kafka_records(kafka)
    assert mapped.schema == spark.createDataFrame([], TOPIC_SCHEMA).schema
    assert sorted(mapped.collect()) == sorted(topic.collect())
    assert sorted(stored_transactions(mapped).collect()) == sorted(stored_transactions(topic).collect())
