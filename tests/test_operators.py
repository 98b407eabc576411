"""Operators checked against brute-force Python on small built rows, odd rows included."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

from ledgerline.operators.conform import clean_snapshot
from ledgerline.operators.contracts import CUSTOMERS
from ledgerline.operators.dedup import count_copies, keep_first_per_key
from ledgerline.operators.joins import hot_keys, join_dimension
from ledgerline.operators.merge import merge_new_keys
from ledgerline.operators.positions import sort_columns, with_positions
from ledgerline.sinks.tables import read_snapshot, write_snapshot


def _rows(seed=7, n=400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "HOT" if i % 3 == 0 else (None if i % 17 == 0 else f"K{rnd.randint(0, 40):02d}")
        rows.append((key, rnd.choice([None, "a", "b", "é", "b "]), rnd.randint(0, 5)))
    rows += rows[:10]  # exact repeats
    return rows


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_positions_are_dense_and_sorted(spark, partitions):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, v string, n int").repartition(partitions)
    got = with_positions(df, sort_columns(["k", "v", "n"]), num_partitions=partitions).collect()
    assert sorted(r.pos for r in got) == list(range(len(rows)))

    def key(r):
        return tuple((x is None, x) for x in r)

    expected = sorted(rows, key=key)
    assert [(r.k, r.v, r.n) for r in sorted(got, key=lambda r: r.pos)] == expected


def test_keep_first_per_key_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, v string, n int")
    order = [(F.col("n"), df.schema["n"].dataType, True), (F.col("v"), StringType(), False)]
    got = {r.k: (r.v, r.n) for r in keep_first_per_key(df, "k", order).collect()}
    expected = {}
    for k, v, n in rows:
        if k is None:
            continue
        cand = (-n, v is None, v or "")
        if k not in expected or cand < expected[k][0]:
            expected[k] = (cand, (v, n))
    assert got == {k: val for k, (_, val) in expected.items()}


def test_descending_text_prefers_the_longer_string(spark):
    df = spark.createDataFrame([("k", "ab"), ("k", "abc"), ("k", None), ("k", "aa")], "k string, t string")
    got = keep_first_per_key(df, "k", [(F.col("t"), StringType(), True)]).first()
    assert got.t == "abc"


def test_descending_date_with_nulls_lowest(spark):
    df = spark.createDataFrame([("k", None), ("k", "2024-01-02"), ("k", "2023-12-31")], "k string, d string")
    got = keep_first_per_key(df, "k", [(F.to_date("d"), DateType(), True)]).first()
    assert got.d == "2024-01-02"


def test_count_copies_sums_to_input(spark):
    rows = _rows()
    got = count_copies(spark.createDataFrame(rows, "k string, v string, n int")).collect()
    assert sum(r.n_copies for r in got) == len(rows)
    assert len(got) == len(set(rows))


def test_merge_is_idempotent(spark, scratch):
    target = os.path.join(scratch, "t")
    batch1 = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), (None, 3)], "id string, v int")
    batch2 = spark.createDataFrame([("b", 9), ("c", 3)], "id string, v int")
    merge_new_keys(batch1, target, "id")
    merge_new_keys(batch2, target, "id")
    merge_new_keys(batch1, target, "id")
    got = sorted(tuple(r) for r in spark.read.parquet(target).collect())
    assert got == [("a", 1), ("b", 2), ("c", 3)]


def test_join_dimension_split_path_equals_plain_join(spark):
    fact = spark.createDataFrame([("HOT" if i % 2 else f"K{i % 7}", i) for i in range(300)] + [(None, -1)], "k string, n int")
    dim = spark.createDataFrame([("HOT", "h")] + [(f"K{i}", f"d{i}") for i in range(5)], "k string, d string")
    assert hot_keys(fact, "k", 0.1) == ["HOT"]
    split = join_dimension(fact, dim, "k", max_broadcast_rows=0, hot_share=0.1)
    plain = fact.join(dim, "k", "left")
    assert sorted(map(tuple, split.select("k", "n", "d").collect()), key=repr) == sorted(map(tuple, plain.select("k", "n", "d").collect()), key=repr)


def test_snapshot_failure_leaves_previous_version(spark, scratch):
    path = os.path.join(scratch, "snap")
    write_snapshot(spark.createDataFrame([(1,)], "x int"), path)
    bad = spark.createDataFrame([("1",), ("boom",)], "x string").select(F.col("x").cast("int").alias("x")).select(
        F.assert_true(F.col("x").isNotNull()).alias("ok"), "x"
    )
    with pytest.raises(Exception):
        write_snapshot(bad, path)
    assert [r.x for r in read_snapshot(spark, path).collect()] == [1]
    write_snapshot(spark.createDataFrame([(2,)], "x int"), path)
    assert [r.x for r in read_snapshot(spark, path).collect()] == [2]


def test_rejects_queue_matches_load_report(spark, odd_dir):
    from ledgerline.plans.ingest import ingest_load_report, ingest_rejects

    rejects = ingest_rejects(spark, odd_dir)
    per_entity = {r.entity: r["count"] for r in rejects.groupBy("entity").count().collect()}
    report = {r.entity: r.rejected_rows for r in ingest_load_report(spark, odd_dir).collect()}
    assert {k: v for k, v in report.items() if v} == per_entity
    assert rejects.filter("size(errors) = 0").count() == 0


@pytest.mark.parametrize("max_keys", [0, 100])
def test_merge_paths_agree(spark, scratch, max_keys):
    target = os.path.join(scratch, f"m{max_keys}")
    rows = [(f"T{i % 37}", i) for i in range(120)]
    for start in (0, 40, 80, 0):
        batch = spark.createDataFrame(rows[start:start + 40], "id string, v int")
        merge_new_keys(batch, target, "id", order=[("v", batch.schema["v"].dataType, False)], max_broadcast_keys=max_keys)
    got = sorted(tuple(r) for r in spark.read.parquet(target).collect())
    first = {}
    for k, v in rows:
        first.setdefault(k, v)
    assert got == sorted(first.items())


def test_positions_split_a_hot_group_of_copies(spark):
    rows = [("same", 1)] * 600 + [(f"k{i:03d}", i) for i in range(60)]
    df = spark.createDataFrame(rows, "k string, n int").repartition(4)
    numbered = with_positions(df, sort_columns(["k", "n"]), num_partitions=6)
    assert sorted(r.pos for r in numbered.collect()) == list(range(len(rows)))
    per_task = numbered.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert max(r["count"] for r in per_task) < 600


def test_cleaning_twice_changes_nothing(spark):
    """``Null`` becomes a missing-value token by its change of case, whichever way that goes."""
    columns = CUSTOMERS.columns
    codes = {"branch_id": " Null", "segment": "NULl\t", "kyc_status": "N/a", "full_name": "Null"}
    snapshot = spark.createDataFrame([tuple(codes.get(c, "x") for c in columns)], ", ".join(f"{c} string" for c in columns))
    once = clean_snapshot(snapshot, CUSTOMERS)
    row = once.first()
    assert (row.branch_id, row.segment, row.kyc_status, row.full_name) == (None, None, None, "Null")
    assert clean_snapshot(once, CUSTOMERS).collect() == [row]
