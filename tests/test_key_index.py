"""The index by key of an append table, and the consumer's use of it."""

from __future__ import annotations

import dataclasses
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerline.operators.merge import merge_new_keys
from ledgerline.sinks import key_index
from ledgerline.sinks.key_index import BUCKET, KeyIndex, bucket_of
from ledgerline.sinks.tables import child_names
from ledgerline.streaming import consumer as C
from ledgerline.streaming.events import stored_transactions
from test_streaming import _topic

KEYS = StructType([StructField("id", StringType())])


def rows(spark, numbers):
    return spark.createDataFrame([(f"K{n}", n) for n in numbers], "id string, v int")


def ids(df):
    return sorted(r.id for r in df.select("id").collect())


def test_a_search_reads_only_the_folders_of_its_keys(spark, scratch):
    table = f"{scratch}/t"
    index = KeyIndex(table, f"{scratch}/index", KEYS, recent_files=0)
    rows(spark, range(2000)).write.parquet(table)
    wanted = rows(spark, [5, 17, 5000])
    found = index.entries(wanted)
    buckets = {r[0] for r in wanted.select(bucket_of("id")).collect()}
    read = {os.path.basename(os.path.dirname(f)) for f in found.inputFiles()}
    assert read == {f"{BUCKET}={b}" for b in buckets}
    assert ids(found.join(wanted, "id", "left_semi")) == ["K17", "K5"]
    assert len(index.files_with(wanted)) <= 2
    assert index.files_with(rows(spark, [5000])) == []


def test_new_files_are_found_before_they_are_indexed(spark, scratch):
    table = f"{scratch}/t"
    index = KeyIndex(table, f"{scratch}/index", KEYS, recent_files=3)
    for n in range(6):
        rows(spark, [n]).coalesce(1).write.mode("append").parquet(table)
        assert ids(index.entries(rows(spark, range(6)))) == sorted(f"K{k}" for k in range(n + 1))
    assert len(child_names(spark, f"{scratch}/index/manifest")) > 0


def test_portions_are_merged_and_a_rewritten_table_is_indexed_anew(spark, scratch, monkeypatch):
    monkeypatch.setattr(key_index, "MOST_LOADS", 2)
    table = f"{scratch}/t"
    index = KeyIndex(table, f"{scratch}/index", KEYS, recent_files=0)
    for n in range(4):
        rows(spark, [n, n + 10]).coalesce(1).write.mode("append").parquet(table)
        index.entries(rows(spark, [n]))
    assert len(index._covered(spark)) <= 2
    everything = [0, 1, 2, 3, 10, 11, 12, 13]
    assert ids(index.entries(rows(spark, everything))) == sorted(f"K{n}" for n in everything)
    rows(spark, [1, 2]).coalesce(1).write.mode("overwrite").parquet(table)
    assert ids(index.entries(rows(spark, everything))) == ["K1", "K2"]


@pytest.mark.parametrize("max_keys", [0, 100])
def test_a_merge_with_an_index_adds_the_same_rows(spark, scratch, max_keys):
    index = KeyIndex(f"{scratch}/t", f"{scratch}/index", KEYS, recent_files=0)
    for start in (0, 20, 10, 0):
        merge_new_keys(rows(spark, range(start, start + 20)), f"{scratch}/t", "id", max_broadcast_keys=max_keys, index=index)
    assert ids(spark.read.parquet(f"{scratch}/t")) == sorted(f"K{n}" for n in range(40))


def test_the_consumer_gives_the_same_table_with_every_file_indexed(spark, scratch, monkeypatch):
    real = C.transaction_index
    topic = _topic(spark, f"{scratch}/topic", n=150)
    slices = [topic.where(F.col("msg_offset") % 3 == k) for k in (2, 0, 1)]
    tables = []
    for name, recent in (("direct", 1000), ("indexed", 0)):
        monkeypatch.setattr(C, "transaction_index", lambda paths, recent=recent: dataclasses.replace(real(paths), recent_files=recent))
        paths = C.ConsumerPaths.under(f"{scratch}/{name}")
        for part in [*slices, slices[0]]:
            C.load_topic_batch(spark, part, paths)
        tables.append(sorted(C.read_raw_transactions(spark, paths).collect(), key=lambda r: r.transaction_id))
    assert tables[0] == tables[1] == sorted(stored_transactions(topic).collect(), key=lambda r: r.transaction_id)
    one = tables[0][7]
    assert C.stored_transaction(spark, paths, f" {one.transaction_id}\t").collect() == [one]
    for missing in ("TX", "", None):
        assert C.stored_transaction(spark, paths, missing).collect() == []
