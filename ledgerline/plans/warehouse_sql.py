"""Reference SQL (DuckDB dialect) for the warehouse jobs.

Builds on the loaded-entity SQL of ``ingest_sql`` and the staging SQL of
``transactions_sql``, so each layer is stated in terms of the one below.
"""

from __future__ import annotations

from ledgerline.plans.ingest_sql import (
    LOADED_ACCOUNTS_SQL,
    LOADED_BRANCHES_SQL,
    LOADED_CARDS_SQL,
    LOADED_CUSTOMERS_SQL,
    LOADED_LOANS_SQL,
    LOADED_MERCHANTS_SQL,
)
from ledgerline.plans.transactions_sql import STAGING_CTE, STORED_TRANSACTIONS_CTE

ENTITIES_CTE = (
    f"c AS ({LOADED_CUSTOMERS_SQL}), a AS ({LOADED_ACCOUNTS_SQL}), k AS ({LOADED_CARDS_SQL}), "
    f"l AS ({LOADED_LOANS_SQL}), m AS ({LOADED_MERCHANTS_SQL}), b AS ({LOADED_BRANCHES_SQL})"
)

DIM_ACCOUNT_CTE = (
    "dim_account AS (SELECT a.account_id, a.customer_id, a.account_type, a.currency, a.status, a.balance, a.opened_on, "
    "c.segment, b.branch_name FROM a LEFT JOIN c ON a.customer_id = c.customer_id LEFT JOIN b ON c.branch_id = b.branch_id)"
)

FACT_CTE = (
    f"{STAGING_CTE}, {ENTITIES_CTE}, {DIM_ACCOUNT_CTE}, fact AS (SELECT s.*, d.customer_id, d.segment, d.branch_name, m.merchant_name "
    "FROM staging s LEFT JOIN dim_account d ON s.account_id = d.account_id LEFT JOIN m ON s.merchant_id = m.merchant_id)"
)

DAILY_SEGMENT_CTE = (
    FACT_CTE + ", daily AS (SELECT txn_date, segment, currency, count(*) AS txn_count, "
    "CAST(sum(amount) AS DECIMAL(18,2)) AS total_amount FROM fact GROUP BY ALL)"
)

SEGMENT_TOTALS_CTE = (
    DAILY_SEGMENT_CTE + ", totals AS (SELECT segment, currency, CAST(sum(txn_count) AS BIGINT) AS txn_count, "
    "CAST(sum(total_amount) AS DECIMAL(18,2)) AS total_amount FROM daily GROUP BY ALL)"
)

CUSTOMER_DIMENSION_SQL = (
    f"WITH {ENTITIES_CTE} SELECT c.customer_id, c.full_name, c.segment, c.kyc_status, c.branch_id, b.branch_name, b.region "
    "FROM c LEFT JOIN b ON c.branch_id = b.branch_id"
)

ACCOUNT_DIMENSION_SQL = f"WITH {ENTITIES_CTE}, {DIM_ACCOUNT_CTE} SELECT * FROM dim_account"

CARD_DIMENSION_SQL = (
    f"WITH {ENTITIES_CTE} SELECT k.card_id, k.account_id, k.card_type, k.network, k.status, k.credit_limit, k.issued_on, "
    "a.customer_id, a.currency FROM k LEFT JOIN a ON k.account_id = a.account_id"
)

MERCHANT_DIMENSION_SQL = f"WITH {ENTITIES_CTE} SELECT merchant_id, merchant_name, mcc, category, country, status FROM m"

TRANSACTION_FACT_SQL = f"WITH {FACT_CTE} SELECT * FROM fact"

DAILY_SEGMENT_SQL = f"WITH {DAILY_SEGMENT_CTE} SELECT * FROM daily"

SEGMENT_TOTALS_SQL = f"WITH {SEGMENT_TOTALS_CTE} SELECT * FROM totals"

RETAIL_MARCH_SLICE_SQL = (
    f"WITH {DAILY_SEGMENT_CTE} SELECT txn_date, currency, txn_count, total_amount FROM daily "
    "WHERE segment = 'retail' AND txn_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'"
)

MERCHANT_DAILY_VOLUME_SQL = (
    f"WITH {FACT_CTE} SELECT txn_date, merchant_id, currency, max(merchant_name) AS merchant_name, count(*) AS txn_count, "
    "CAST(sum(amount) AS DECIMAL(18,2)) AS total_amount, count(DISTINCT account_id) AS n_accounts "
    "FROM fact WHERE merchant_id IS NOT NULL GROUP BY txn_date, merchant_id, currency"
)

BRANCH_MONTHLY_ACTIVITY_SQL = (
    f"WITH {FACT_CTE} SELECT date_trunc('month', txn_date)::DATE AS month, branch_name, currency, count(*) AS txn_count, "
    "CAST(sum(amount) AS DECIMAL(18,2)) AS total_amount, count(DISTINCT customer_id) AS n_customers FROM fact GROUP BY 1, 2, 3"
)

ACCOUNT_MONTHLY_SUMMARY_SQL = (
    f"WITH {STAGING_CTE}, s AS (SELECT account_id, date_trunc('month', txn_date)::DATE AS month, currency, count(*) AS n_txn, "
    "coalesce(sum(amount) FILTER (WHERE direction = 'in'), 0) AS i, coalesce(sum(amount) FILTER (WHERE direction = 'out'), 0) AS o "
    "FROM staging WHERE status = 'completed' AND txn_date IS NOT NULL GROUP BY 1, 2, 3) "
    "SELECT account_id, month, currency, n_txn, CAST(i AS DECIMAL(18,2)) AS total_in, CAST(o AS DECIMAL(18,2)) AS total_out, "
    "CAST(i - o AS DECIMAL(18,2)) AS net FROM s"
)

CUSTOMER_PORTFOLIO_SQL = (
    f"WITH {ENTITIES_CTE} SELECT c.customer_id, "
    "(SELECT count(*) FROM a WHERE a.customer_id = c.customer_id) AS n_accounts, "
    "(SELECT count(*) FROM k JOIN a ON k.account_id = a.account_id WHERE a.customer_id = c.customer_id) AS n_cards, "
    "(SELECT count(*) FROM l WHERE l.customer_id = c.customer_id) AS n_loans, "
    "(SELECT CAST(sum(principal) AS DECIMAL(18,2)) FROM l WHERE l.customer_id = c.customer_id) AS total_principal FROM c"
)

LOAN_BOOK_SQL = (
    f"WITH {ENTITIES_CTE} SELECT product, status, count(*) AS n_loans, CAST(sum(principal) AS DECIMAL(18,2)) AS total_principal, "
    "avg(CAST(interest_rate AS DOUBLE)) AS avg_interest_rate, avg(CAST(term_months AS DOUBLE)) AS avg_term_months FROM l GROUP BY ALL"
)

TOP_MERCHANTS_SQL = (
    f"WITH {FACT_CTE}, p AS (SELECT date_trunc('month', txn_date)::DATE AS month, currency, merchant_id, "
    "max(merchant_name) AS merchant_name, coalesce(CAST(sum(amount) AS DECIMAL(18,2)), 0) AS total_amount, count(*) AS txn_count "
    "FROM fact WHERE status = 'completed' AND merchant_id IS NOT NULL AND txn_date IS NOT NULL GROUP BY 1, 2, 3), "
    "r AS (SELECT *, CAST(row_number() OVER (PARTITION BY month, currency ORDER BY total_amount DESC, merchant_id) AS INTEGER) AS rank FROM p) "
    "SELECT month, currency, rank, merchant_id, merchant_name, total_amount, txn_count FROM r WHERE rank <= 10"
)

MERCHANT_CONCENTRATION_SQL = (
    f"WITH {STAGING_CTE}, p AS (SELECT txn_date, merchant_id, count(*) AS n FROM staging "
    "WHERE merchant_id IS NOT NULL AND txn_date IS NOT NULL GROUP BY 1, 2), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY txn_date ORDER BY n DESC, merchant_id) AS rk, "
    "sum(n) OVER (PARTITION BY txn_date) AS n_txn, count(*) OVER (PARTITION BY txn_date) AS n_merchants FROM p) "
    "SELECT txn_date, CAST(n_txn AS BIGINT) AS n_txn, n_merchants, merchant_id AS top_merchant_id, n AS top_txn, "
    "n / n_txn AS top_share FROM r WHERE rk = 1"
)

MART_TOTALS_CHECK_SQL = (
    f"WITH {SEGMENT_TOTALS_CTE}, "
    "raw AS (SELECT currency, count(*) AS raw_count, CAST(sum(amount) AS DECIMAL(18,2)) AS raw_total FROM staging GROUP BY currency), "
    "mart AS (SELECT currency, CAST(sum(txn_count) AS BIGINT) AS mart_count, CAST(sum(total_amount) AS DECIMAL(18,2)) AS mart_total "
    "FROM totals GROUP BY currency) "
    "SELECT coalesce(raw.currency, mart.currency) AS currency, raw_count, raw_total, mart_count, mart_total, "
    "(raw_count IS NOT DISTINCT FROM mart_count) AND (raw_total IS NOT DISTINCT FROM mart_total) AS matches "
    "FROM raw FULL OUTER JOIN mart ON raw.currency IS NOT DISTINCT FROM mart.currency"
)


def _orphans(relation: str, child: str, ref: str, parent: str, key: str) -> str:
    return (
        f"SELECT '{relation}' AS relation, count(*) AS n_refs, count(*) FILTER (WHERE p.{key} IS NULL) AS n_orphans, "
        f"count(DISTINCT x.{ref}) FILTER (WHERE p.{key} IS NULL) AS n_missing_values "
        f"FROM {child} x LEFT JOIN {parent} p ON x.{ref} = p.{key} WHERE x.{ref} IS NOT NULL"
    )


ORPHAN_REFERENCES_SQL = f"WITH {STORED_TRANSACTIONS_CTE}, {ENTITIES_CTE} " + " UNION ALL ".join(
    [
        _orphans("customers.branch_id→branches", "c", "branch_id", "b", "branch_id"),
        _orphans("accounts.customer_id→customers", "a", "customer_id", "c", "customer_id"),
        _orphans("cards.account_id→accounts", "k", "account_id", "a", "account_id"),
        _orphans("loans.customer_id→customers", "l", "customer_id", "c", "customer_id"),
        _orphans("loans.account_id→accounts", "l", "account_id", "a", "account_id"),
        _orphans("transactions.account_id→accounts", "stored", "account_id", "a", "account_id"),
        _orphans("transactions.merchant_id→merchants", "stored", "merchant_id", "m", "merchant_id"),
    ]
)
