"""Reference SQL (DuckDB dialect) for the reconciliation jobs.

The comparison jobs that infer column types at run time (the full
reconciliation report and the schema listing) are tested with hand-built
cases instead of SQL.
"""

from __future__ import annotations

PAD = "' ' || chr(9)"

CUSTOMER_COLUMNS = ["customer_id", "full_name", "email", "phone", "birth_date", "branch_id", "segment", "kyc_status", "created_at", "updated_at"]
ACCOUNT_COLUMNS = ["account_id", "customer_id", "branch_id", "account_type", "currency", "status", "balance", "opened_on", "closed_on", "updated_at"]
ACCOUNT_DB_COLUMNS = ["account_id", "balance", "currency", "status", "account_type", "customer_id", "branch_id", "opened_on", "closed_on", "updated_at"]
SOURCE_TABLES = ["accounts", "branches", "cards", "customers", "loans", "merchants", "accounts_db", "customers_db", "txn_ledger", "txn_messages"]
ENTITY_TABLES = ["accounts", "branches", "cards", "customers", "loans", "merchants"]
FIRST_COLUMNS = {"accounts": "account_id", "branches": "branch_id", "cards": "card_id", "customers": "customer_id", "loans": "loan_id", "merchants": "merchant_id"}

SOURCE_ROW_COUNTS_SQL = " UNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in SOURCE_TABLES)

CUSTOMERS_DB_IN_CSV_ORDER_SQL = f"SELECT {', '.join(CUSTOMER_COLUMNS)} FROM customers_db"

ACCOUNTS_DB_NUMBERED_SQL = (
    "SELECT row_number() OVER (ORDER BY " + ", ".join(f"{c} ASC NULLS LAST" for c in ACCOUNT_DB_COLUMNS) + f") - 1 AS pos, "
    f"{', '.join(ACCOUNT_DB_COLUMNS)} FROM accounts_db"
)

_CUSTOMER_MULTISET = (
    f"l AS (SELECT {', '.join(CUSTOMER_COLUMNS)}, count(*) AS n FROM customers GROUP BY ALL), "
    f"r AS (SELECT {', '.join(CUSTOMER_COLUMNS)}, count(*) AS n FROM customers_db GROUP BY ALL), "
    "j AS (SELECT coalesce(l.n, 0) AS ln, coalesce(r.n, 0) AS rn FROM l FULL OUTER JOIN r ON "
    + " AND ".join(f"l.{c} IS NOT DISTINCT FROM r.{c}" for c in CUSTOMER_COLUMNS)
    + ")"
)
TABLES_IDENTICAL_SQL = (
    f"WITH {_CUSTOMER_MULTISET}, s AS (SELECT CAST(sum(greatest(ln - rn, 0)) AS BIGINT) AS le, CAST(sum(greatest(rn - ln, 0)) AS BIGINT) AS re FROM j) "
    "SELECT 'customers' AS table_name, true AS types_match, le = 0 AND re = 0 AS identical, le AS left_extra, re AS right_extra FROM s "
    "UNION ALL SELECT 'accounts', false, false, NULL, NULL"
)

_NUMBERED = (
    "lp AS (SELECT *, row_number() OVER (ORDER BY " + ", ".join(f"{c} ASC NULLS LAST" for c in CUSTOMER_COLUMNS) + ") - 1 AS pos FROM customers), "
    "rp AS (SELECT *, row_number() OVER (ORDER BY " + ", ".join(f"{c} ASC NULLS LAST" for c in CUSTOMER_COLUMNS) + ") - 1 AS pos FROM customers_db), "
    "pairs AS (SELECT lp.pos, lp.customer_id AS left_id, rp.customer_id AS right_id, "
    + ", ".join(f"coalesce(lp.{c} <> rp.{c}, true) AS {c}_differs" for c in CUSTOMER_COLUMNS)
    + ", "
    + " OR ".join(f"coalesce(lp.{c} <> rp.{c}, true)" for c in CUSTOMER_COLUMNS)
    + " AS differs, "
    + " OR ".join(f"(lp.{c} IS DISTINCT FROM rp.{c})" for c in CUSTOMER_COLUMNS)
    + " AS differs_nullsafe FROM lp JOIN rp ON lp.pos = rp.pos)"
)

CUSTOMER_CELL_DIFF_SQL = f"WITH {_NUMBERED} SELECT pos, {', '.join(c + '_differs' for c in CUSTOMER_COLUMNS)} FROM pairs"

CUSTOMER_POSITIONAL_DIFF_SQL = f"WITH {_NUMBERED} SELECT pos, left_id, right_id, differs, differs_nullsafe FROM pairs"

CUSTOMER_DIFF_ROW_COUNT_SQL = (
    f"WITH {_NUMBERED} SELECT (SELECT count(*) FROM customers) AS left_rows, (SELECT count(*) FROM customers_db) AS right_rows, "
    "count(*) AS n_paired, count(*) FILTER (WHERE differs) AS n_diff_rows, count(*) FILTER (WHERE differs_nullsafe) AS n_diff_rows_nullsafe FROM pairs"
)


def _money_equal(l: str, r: str) -> str:
    return (
        f"(CASE WHEN {l} IS NULL AND {r} IS NULL THEN true WHEN {l} IS NOT NULL AND {r} IS NOT NULL "
        f"AND regexp_full_match({l}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN round(TRY_CAST({l} AS DECIMAL(38,6)), 2) = "
        f"round(CAST({r} AS DECIMAL(38,6)), 2) ELSE false END)"
    )


def _keyed(table: str, key: str, columns: list[str], money: tuple[str, ...] = ()) -> str:
    shared = [c for c in columns if c != key]
    agg = ", ".join(f"min({c}) AS {c}" for c in shared)
    differs = {c: (f"NOT {_money_equal('l.' + c, 'r.' + c)}" if c in money else f"l.{c} IS DISTINCT FROM r.{c}") for c in shared}
    return (
        f"(SELECT '{table}' AS table_name, key_value, left_count, right_count, status, "
        "CASE WHEN status = 'changed' THEN diffs ELSE []::VARCHAR[] END AS changed_columns, drift FROM ("
        "SELECT *, CASE WHEN left_count = 0 THEN 'right_only' WHEN right_count = 0 THEN 'left_only' "
        "WHEN left_count > 1 OR right_count > 1 THEN 'duplicate' WHEN len(diffs) > 0 THEN 'changed' ELSE 'same' END AS status FROM ("
        f"SELECT coalesce(l.k, r.k) AS key_value, coalesce(l.n, 0) AS left_count, coalesce(r.n, 0) AS right_count, "
        "list_sort(list_filter(["
        + ", ".join(f"CASE WHEN {differs[c]} THEN '{c}' END" for c in shared)
        + "], lambda x: x IS NOT NULL)) AS diffs, {"
        + ", ".join(f"'{c}': {differs[c]}" for c in shared)
        + "} AS drift "
        f"FROM (SELECT {key} AS k, count(*) AS n, {agg} FROM {table} WHERE {key} IS NOT NULL GROUP BY {key}) l "
        f"FULL OUTER JOIN (SELECT CAST({key} AS VARCHAR) AS k, count(*) AS n, {agg} FROM {table}_db WHERE {key} IS NOT NULL GROUP BY {key}) r "
        "ON l.k = r.k)))"
    )


KEYED_ROWS_CTE = (
    "keyed AS ("
    + _keyed("customers", "customer_id", CUSTOMER_COLUMNS)
    + " UNION ALL "
    + _keyed("accounts", "account_id", ACCOUNT_COLUMNS, money=("balance",))
    + ")"
)

KEYED_DIFF_SQL = f"WITH {KEYED_ROWS_CTE} SELECT table_name, key_value, left_count, right_count, status, changed_columns FROM keyed"

KEYED_DIFF_SUMMARY_SQL = f"WITH {KEYED_ROWS_CTE} SELECT table_name, status, count(*) AS n_keys FROM keyed GROUP BY ALL"

COLUMN_DRIFT_SQL = f"WITH {KEYED_ROWS_CTE} " + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS n_compared, count(*) FILTER (WHERE drift['{c}']) AS n_differs "
    f"FROM keyed WHERE table_name = '{t}' AND left_count = 1 AND right_count = 1"
    for t, cols, key in (("customers", CUSTOMER_COLUMNS, "customer_id"), ("accounts", ACCOUNT_COLUMNS, "account_id"))
    for c in cols
    if c != key
)


def _key_quality_sql(table: str) -> str:
    first = FIRST_COLUMNS[table]
    k = f"CASE WHEN trim({first}, {PAD}) IS NULL OR trim({first}, {PAD}) IN ('', 'NULL') THEN NULL ELSE trim({first}, {PAD}) END"
    return (
        f"SELECT '{table}' AS table_name, "
        f"(SELECT count(*) FROM {table}) AS n_rows, "
        f"(SELECT count(*) FROM {table} WHERE ({k}) IS NULL) AS n_blank_keys, "
        f"(SELECT count(DISTINCT {k}) FROM {table}) AS n_keys, "
        f"(SELECT count(*) FROM (SELECT {k} AS k FROM {table} WHERE ({k}) IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS n_repeated_keys, "
        f"(SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS n_exact_repeats"
    )


KEY_QUALITY_SQL = " UNION ALL ".join(_key_quality_sql(t) for t in ENTITY_TABLES)
