"""Jobs without reference SQL: checked by brute force or by round trip."""

from __future__ import annotations

import re

import oracle
from ledgerline.operators.contracts import ENTITIES
from ledgerline.plans import ingest, reconcile, refresh, transactions_sql, warehouse_sql
from ledgerline.sinks.tables import path_exists, read_snapshot

TOKENS = {"", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A", "<NA>"}
STORED_FAMILY = {"VARCHAR": "text", "DOUBLE": "float", "BIGINT": "integer", "INTEGER": "integer", "BOOLEAN": "boolean"}


def _family(values):
    cells = [v for v in values if v is not None and v not in TOKENS]
    if not cells:
        return "float"
    if all(re.fullmatch(r"[+-]?[0-9]+", v) and -(2**63) <= int(v) < 2**63 for v in cells):
        return "integer"
    if all(re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", v) for v in cells):
        return "float"
    return "text"


def test_schema_compare_by_brute_force(spark, odd_dir):
    con = oracle.connect(odd_dir)
    expected = set()
    for table in ("customers", "accounts"):
        left_cols = [c for c, *_ in con.sql(f"DESCRIBE {table}").fetchall()]
        right = {c: t for c, t, *_ in con.sql(f"DESCRIBE {table}_db").fetchall()}
        right_cols = list(right)
        for name in left_cols + [c for c in right_cols if c not in left_cols]:
            lt = _family([r[0] for r in con.sql(f'SELECT "{name}" FROM {table}').fetchall()]) if name in left_cols else None
            rt = STORED_FAMILY[right[name]] if name in right else None
            expected.add((table, name, left_cols.index(name) + 1 if name in left_cols else None,
                          right_cols.index(name) + 1 if name in right else None, lt, rt, lt is not None and lt == rt))
    got = {tuple(r) for r in reconcile.schema_compare(spark, odd_dir).collect()}
    assert got == expected


def test_reconcile_report_agrees_with_its_parts(spark, odd_dir):
    report = {r.table_name: r for r in reconcile.reconcile_sources(spark, odd_dir).collect()}
    counts = {r.table_name: r.row_count for r in reconcile.row_counts(spark, odd_dir).collect()}
    families = {(r.table_name, r.column_name): r.same_type for r in reconcile.schema_compare(spark, odd_dir).collect()}
    for table, row in report.items():
        assert row.left_rows == counts[table]
        if table in ("customers", "accounts"):
            assert row.right_rows == counts[f"{table}_db"]
            assert row.types_match == all(v for (t, _), v in families.items() if t == table)
            if row.left_rows != row.right_rows:
                assert row.status == "different" and row.n_diff_rows is None
        else:
            assert row.status == "missing_right" and row.right_rows is None


def test_refresh_writes_every_layer_as_its_job_would(spark, odd_dir, scratch):
    report = refresh.refresh_warehouse(spark, odd_dir, scratch)
    con = oracle.connect(odd_dir)
    checks = {
        ("staging", "transactions"): transactions_sql.STAGING_TRANSACTIONS_SQL,
        ("warehouse", "dim_account"): warehouse_sql.ACCOUNT_DIMENSION_SQL,
        ("warehouse", "fact_transaction"): warehouse_sql.TRANSACTION_FACT_SQL,
        ("marts", "daily_segment"): warehouse_sql.DAILY_SEGMENT_SQL,
        ("marts", "segment_totals"): warehouse_sql.SEGMENT_TOTALS_SQL,
        ("marts", "merchant_daily_volume"): warehouse_sql.MERCHANT_DAILY_VOLUME_SQL,
        ("marts", "top_merchants_by_month"): warehouse_sql.TOP_MERCHANTS_SQL,
    }
    for (layer, name), sql in checks.items():
        path, expected_cols = f"{scratch}/{layer}/{name}", list(con.sql(sql).columns)
        table = spark.read.option("mergeSchema", True).parquet(f"{path}/files") if path_exists(spark, f"{path}/manifest") else read_snapshot(spark, path)
        problem = oracle.diff(table.select(*expected_cols), con, sql)
        assert problem is None, (layer, name, problem)
    assert {(layer, name) for layer, name, _ in report} >= set(checks)


def test_loaded_tables_have_contract_types(spark, small_dir):
    for name, contract in ENTITIES.items():
        result = ingest.ingest_entity(spark, small_dir, contract)
        assert read_snapshot(spark, result.raw_path).schema == contract.typed_schema()
        assert result.input_rows == result.loaded_rows + result.rejected_rows + result.dropped_rows
