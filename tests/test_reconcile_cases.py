"""Small hand-built comparison cases for the reconciliation report."""

from __future__ import annotations

import os

import pytest

from ledgerline.operators.reconcile import compare_copies, keyed_diff, tables_identical
from ledgerline.plans.reconcile import reconcile_report


def _report(spark, left_rows, left_schema, right_rows, right_schema):
    left = spark.createDataFrame(left_rows, left_schema)
    right = spark.createDataFrame(right_rows, right_schema)
    row = compare_copies("t", left, right)
    return dict(zip(["table_name", "status", "left_rows", "right_rows", "left_columns", "right_columns", "types_match", "n_diff_rows", "n_diff_rows_nullsafe"], row))


def test_row_order_does_not_matter(spark):
    r = _report(spark, [("1", "a"), ("2", "b")], "id string, v string", [(2, "b"), (1, "a")], "id bigint, v string")
    assert r["status"] == "identical" and r["n_diff_rows"] is None


def test_matching_nulls_are_identical(spark):
    # An all-null CSV column reads as floating point, so the copy's column is a float too.
    r = _report(spark, [("1", None)], "id string, v string", [(1, None)], "id bigint, v double")
    assert r["status"] == "identical"


def test_all_null_csv_column_against_text_is_a_type_mismatch(spark):
    r = _report(spark, [("1", None)], "id string, v string", [(1, None)], "id bigint, v string")
    assert (r["status"], r["types_match"], r["n_diff_rows"], r["n_diff_rows_nullsafe"]) == ("different", False, 1, 0)


def test_a_null_inflates_the_strict_count(spark):
    r = _report(spark, [("1", None), ("2", "b")], "id string, v string", [(1, None), (2, "c")], "id bigint, v string")
    assert (r["status"], r["n_diff_rows"], r["n_diff_rows_nullsafe"]) == ("different", 2, 1)


def test_integer_against_float_is_different_with_no_differing_rows(spark):
    r = _report(spark, [("1", "5")], "id string, v string", [(1, 5.0)], "id bigint, v double")
    assert (r["status"], r["types_match"], r["n_diff_rows"]) == ("different", False, 0)


def test_integer_against_text_differs(spark):
    r = _report(spark, [("1", "5")], "id string, v string", [(1, "5")], "id bigint, v string")
    assert (r["status"], r["n_diff_rows"]) == ("different", 1)


def test_shifted_rows(spark):
    r = _report(spark, [("1", "a"), ("2", "b")], "id string, v string", [(2, "b"), (3, "c")], "id bigint, v string")
    assert (r["status"], r["n_diff_rows"]) == ("different", 2)


def test_unequal_length_has_no_count(spark):
    r = _report(spark, [("1", "a")], "id string, v string", [(1, "a"), (1, "a")], "id bigint, v string")
    assert (r["status"], r["n_diff_rows"]) == ("different", None)


def test_name_case_is_a_schema_mismatch(spark):
    r = _report(spark, [("1",)], "id string", [(1,)], "ID bigint")
    assert r["status"] == "schema_mismatch" and r["types_match"] is None


def test_missing_value_tokens_on_the_csv_side_are_null(spark):
    r = _report(spark, [("1", "NA"), ("2", "b")], "id string, v string", [(1, None), (2, "b")], "id bigint, v string")
    assert r["status"] == "identical"


def test_missing_side_reported_and_absent_database_fails(spark, scratch):
    left = spark.createDataFrame([("1",)], "id string")
    assert compare_copies("t", left, None)[1] == "missing_right"
    assert compare_copies("t", None, left)[1] == "missing_left"
    with pytest.raises(FileNotFoundError):
        reconcile_report(spark, scratch, os.path.join(scratch, "no-such-database"))


def test_report_continues_after_a_missing_table(spark, scratch):
    spark.createDataFrame([("1", "a")], "id string, v string").write.parquet(os.path.join(scratch, "t1.parquet"))
    spark.createDataFrame([(1, "a")], "id bigint, v string").write.parquet(os.path.join(scratch, "t1_db.parquet"))
    spark.createDataFrame([("1", "a")], "id string, v string").write.parquet(os.path.join(scratch, "t2.parquet"))
    rows = {r.table_name: r.status for r in reconcile_report(spark, scratch, scratch, ["t2", "t1"]).collect()}
    assert rows == {"t1": "identical", "t2": "missing_right"}


def test_tables_identical_counts_multiset_extras(spark):
    left = spark.createDataFrame([("a", None), ("a", None), ("b", "x")], "k string, v string")
    right = spark.createDataFrame([("a", None), ("c", "y")], "k string, v string")
    r = tables_identical(spark, "t", left, right).first()
    assert (r.types_match, r.identical, r.left_extra, r.right_extra) == (True, False, 2, 1)


def test_keyed_diff_statuses(spark):
    left = spark.createDataFrame(
        [("1", "a", "10.00"), ("2", "b", "5"), ("3", "c", "1,000.00"), ("4", "d", None), ("4", "d", None), ("5", "e", "1")],
        "id string, name string, balance string",
    )
    right = spark.createDataFrame([("1", "a", 10.0), ("2", "B", 5.004), ("3", "c", 1000.0), ("4", "d", None), ("6", "f", 2.0)], "id string, name string, balance double")
    got = {r.key_value: (r.status, r.changed_columns) for r in keyed_diff(left, right, "id", "t").collect()}
    assert got == {
        "1": ("same", []),
        "2": ("changed", ["name"]),
        "3": ("changed", ["balance"]),
        "4": ("duplicate", []),
        "5": ("left_only", []),
        "6": ("right_only", []),
    }
