"""Daily tables replaced in part, and refreshes that stop half-way.  The messages are made up."""

from __future__ import annotations

import datetime
import json
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import incremental, refresh
from ledgerline.plans import warehouse as W
from ledgerline.sinks import dated
from ledgerline.sinks.tables import child_names, read_snapshot
from ledgerline.streaming.consumer import ConsumerPaths, read_raw_transactions
from ledgerline.streaming.events import TOPIC_SCHEMA

JAN = [datetime.date(2024, 1, d) for d in range(1, 6)]
UTC = datetime.timezone.utc


def day_table(spark, rows):
    return spark.createDataFrame(rows, "transaction_id string, n int, txn_date date")


def rows_of(df):
    return sorted(tuple(r) for r in df.select("transaction_id", "n").collect())


def test_days_are_replaced_and_others_keep_their_files(spark, scratch):
    first = day_table(spark, [("a", 1, JAN[0]), ("b", 2, JAN[1]), ("c", 3, None), ("d", 4, JAN[2])])
    dated.replace_days(first, scratch)
    before = dated.manifest(spark, scratch)
    left = dated.replace_days(day_table(spark, [("x", 9, JAN[0]), ("y", 8, None)]), scratch, [JAN[0], JAN[1], None])
    assert rows_of(left) == [("d", 4), ("x", 9), ("y", 8)]
    after = dated.manifest(spark, scratch)
    assert after[JAN[2]] == before[JAN[2]]
    assert set(after) == {JAN[0], JAN[2], None}


def test_a_failed_write_leaves_the_old_version(spark, scratch):
    dated.replace_days(day_table(spark, [("a", 1, JAN[0]), ("b", 2, JAN[1])]), scratch)
    broken = day_table(spark, [("z", 0, JAN[0])]).withColumn("n", F.raise_error(F.lit("broken row")).cast("int"))
    with pytest.raises(Exception, match="broken row"):
        dated.replace_days(broken, scratch, [JAN[0]])
    assert rows_of(dated.read_days(spark, scratch, broken.schema)) == [("a", 1), ("b", 2)]


def test_only_changed_days_are_written(spark, scratch):
    rows = [(f"t{k}", k, JAN[k % 4]) for k in range(40)]
    dated.write_changed_days(day_table(spark, rows), scratch)
    dated.write_changed_days(day_table(spark, rows[::-1]), scratch)
    assert len(child_names(spark, f"{scratch}/files")) == 1
    rows = [r for r in rows if r[2] != JAN[3]] + [("t40", 40, JAN[0])]
    assert rows_of(dated.write_changed_days(day_table(spark, rows), scratch)) == sorted(r[:2] for r in rows)
    folders = [name for name in child_names(spark, f"{scratch}/files") if not name.startswith(".")]
    written = sorted(len([d for d in child_names(spark, f"{scratch}/files/{f}") if d.startswith("txn_date=")]) for f in folders)
    assert written == [1, 4]


def message(offset: int, transaction: str, day: datetime.date, amount: float, published: int):
    value = {
        "transaction_id": transaction, "account_id": "000000000001", "merchant_id": None, "txn_type": "deposit", "channel": "branch",
        "amount": amount, "currency": "EUR", "status": "completed", "txn_ts": f"{day}T10:00:00.000000Z", "description": None,
    }
    return (0, offset, transaction, json.dumps(value), datetime.datetime(2024, 2, 1, tzinfo=UTC) + datetime.timedelta(minutes=published))


@pytest.fixture(scope="module")
def first_warehouse(spark, odd_dir):
    """Three transactions, one of them alone on its day."""
    root = tempfile.mkdtemp(prefix="ledgerline-first-")
    first = [message(1, "TX1", JAN[0], 5.0, 50), message(2, "TX2", JAN[1], 7.0, 50), message(3, "TX3", JAN[1], 1.0, 50)]
    refresh.refresh_warehouse(spark, odd_dir, root, spark.createDataFrame(first, TOPIC_SCHEMA))
    return root


@pytest.fixture()
def loaded(spark, first_warehouse, scratch):
    """A copy of that warehouse and new messages: another transaction, and an earlier delivery that moves TX1 to another day."""
    new = [message(4, "TX4", JAN[3], 2.0, 60), message(5, "TX1", JAN[2], 6.0, 10), message(2, "TX2", JAN[1], 7.0, 50)]
    return shutil.copytree(first_warehouse, f"{scratch}/warehouse"), spark.createDataFrame(new, TOPIC_SCHEMA)


def expected_totals(spark, root):
    """A full computation from the stored transactions."""
    staging = W.staging_transactions_df(read_raw_transactions(spark, ConsumerPaths.under(root)))
    fact = W.fact_transaction_df(staging, read_snapshot(spark, f"{root}/warehouse/dim_account"), read_snapshot(spark, f"{root}/raw/merchants"))
    return sorted((r.txn_date, r.txn_count, r.total_amount) for r in W.daily_segment_df(fact).collect())


@pytest.mark.parametrize(("write", "call"), [("load_topic_batch", 0), ("write_snapshot", 0), ("replace_days", 0), ("replace_days", 1), ("write_snapshot", 1), ("write_snapshot", 2)])
def test_a_stopped_refresh_is_completed_by_the_next(spark, loaded, monkeypatch, write, call):
    """Stopped right after each of its writes; the next run has no messages where the changes are noted already."""
    root, messages = loaded
    real, calls = getattr(incremental, write), []

    def stop_after(*args, **kwargs):
        result = real(*args, **kwargs)
        calls.append(write)
        if len(calls) == call + 1:
            raise KeyboardInterrupt
        return result

    monkeypatch.setattr(incremental, write, stop_after)
    with pytest.raises(KeyboardInterrupt):
        incremental.add_messages(spark, messages, root)
    monkeypatch.setattr(incremental, write, real)
    repeated = messages if write == "load_topic_batch" else messages.limit(0)
    found = incremental.add_messages(spark, repeated, root).collect()
    assert sorted((r.txn_date, r.txn_count, r.total_amount) for r in found) == expected_totals(spark, root)
    assert {r.txn_date: (r.txn_count, r.txn_added) for r in found} == {JAN[1]: (2, 0), JAN[2]: (1, 0), JAN[3]: (1, 1)}
    again = incremental.add_messages(spark, messages, root).collect()
    assert {r.txn_date: (r.txn_count, r.txn_added) for r in again} == {JAN[1]: (2, 0), JAN[2]: (1, 0), JAN[3]: (1, 0)}
