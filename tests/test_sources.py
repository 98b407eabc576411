"""CSV and SQLite readers."""

from __future__ import annotations

import os
import sqlite3

import pytest

from ledgerline.sources.database import read_sqlite_table
from ledgerline.sources.files import read_csv_inferred, read_csv_text


def _write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_csv_text_keeps_values_exactly(spark, scratch):
    path = os.path.join(scratch, "m.csv")
    # Made-up merchant rows covering the CSV dialect's hard cases.
    _write(
        path,
        'merchant_id,merchant_name,mcc,city\n'
        'MC000001,"Cafe, ""Nha"" Minh",0742,  Hà Nội \n'
        'MC000002,,5812,""\n'
        '007,"Phở\tNgon",0001,NA\n',
    )
    got = [tuple(r) for r in read_csv_text(spark, path, ["merchant_id", "merchant_name", "mcc"]).collect()]
    assert got == [("MC000001", 'Cafe, "Nha" Minh', "0742"), ("MC000002", None, "5812"), ("007", "Phở\tNgon", "0001")]


def test_csv_quoted_newline_needs_multiline(spark, scratch):
    path = os.path.join(scratch, "n.csv")
    _write(path, 'id,name\n1,"two\nlines"\n2,plain\n')
    got = sorted(tuple(r) for r in read_csv_text(spark, path, multiline=True).collect())
    assert got == [("1", "two\nlines"), ("2", "plain")]


def test_csv_inferred_types(spark, scratch):
    path = os.path.join(scratch, "b.csv")
    _write(path, "id,phone,rate,name,empty\n1,0246,1.5,NA,\n-2,0912,N/A,x,\n3,#N/A,2e3,y,\n")
    df = read_csv_inferred(spark, path)
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["bigint", "bigint", "double", "string", "double"]
    rows = sorted(tuple(r) for r in df.collect())
    assert rows[0] == (-2, 912, None, "x", None)


def test_csv_header_only(spark, scratch):
    path = os.path.join(scratch, "h.csv")
    _write(path, "a,b\n")
    assert read_csv_text(spark, path).count() == 0


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_sqlite_ranges_read_every_row_once(spark, scratch, partitions):
    path = os.path.join(scratch, f"bank{partitions}.db")
    con = sqlite3.connect(path)
    con.execute("CREATE TABLE accounts_db (account_id TEXT, balance REAL, n INTEGER)")
    rows = [(f"{i:012d}", i * 1.5 if i % 5 else None, i) for i in range(1, 101)] + [("000000000001", 1.5, 1)]
    con.executemany("INSERT INTO accounts_db VALUES (?, ?, ?)", rows)
    con.execute("DELETE FROM accounts_db WHERE n IN (10, 11)")  # gaps in rowid
    con.commit()
    con.close()
    df = read_sqlite_table(spark, path, "accounts_db", num_partitions=partitions)
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["string", "double", "bigint"]
    expected = sorted(r for r in rows if r[2] not in (10, 11))
    assert sorted(tuple(r) for r in df.collect()) == expected


def test_jdbc_ranges_read_every_row_once(spark, scratch):
    from ledgerline.sources.database import read_jdbc_ranges

    url = f"jdbc:derby:{os.path.join(scratch, 'derby')};create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    rows = [(i, f"{i:012d}", float(i) / 4) for i in range(1, 301)] + [(None, "no-key", 0.0)]
    spark.createDataFrame(rows, "n bigint, account_id string, balance double").write.jdbc(url, "ACCOUNTS_DB", properties=props)
    df = read_jdbc_ranges(spark, url, "ACCOUNTS_DB", "n", 7, props)
    assert df.rdd.getNumPartitions() == 7
    assert sorted(map(tuple, df.collect()), key=repr) == sorted(rows, key=repr)
