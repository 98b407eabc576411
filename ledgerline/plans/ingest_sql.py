"""Reference SQL (DuckDB dialect) for the snapshot loading jobs.

Each constant computes, over the source tables registered as views under
their names, what the matching job in ``ingest`` returns.  Tests run both and
compare.  The SQL is built from the same contracts the jobs use, so it states
the rules once: trim spaces and tabs, null the missing-value tokens,
normalise, type strictly, reject, keep one survivor per key.
"""

from __future__ import annotations

from ledgerline.operators.contracts import (
    ACCOUNTS,
    BRANCHES,
    CARDS,
    CUSTOMERS,
    DATE,
    INT,
    LOANS,
    MERCHANTS,
    MONEY,
    PERCENT,
    TEXT,
    TIMESTAMP,
    EntityContract,
    Field,
)

# The missing-value tokens as a SQL list.
TOKENS_SQL = "('', 'NULL', 'null', 'N/A', 'n/a', 'NA', 'NaN', 'nan', 'None', '#N/A', '<NA>')"
PAD_SQL = "' ' || chr(9)"

def q(name: str) -> str:
    return '"' + name + '"'


def clean_sql(expr: str) -> str:
    t = f"trim({expr}, {PAD_SQL})"
    return f"(CASE WHEN {t} IN {TOKENS_SQL} THEN NULL ELSE {t} END)"


def clean_field_sql(f: Field) -> str:
    v = clean_sql(q(f.name))
    if f.nfc:
        v = f"nfc_normalize({v})"
    if f.case == "lower":
        v = f"lower({v})"
    elif f.case == "upper":
        v = f"upper({v})"
    return v


def typed_sql(kind: str, c: str) -> str:
    if kind == TEXT:
        return c
    if kind == DATE:
        return f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END)"
    if kind == TIMESTAMP:
        return (
            f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN timezone('UTC', try_strptime({c}, '%Y-%m-%d %H:%M:%S')) END)"
        )
    if kind == MONEY:
        return f"(CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+(\\.[0-9]{{0,2}})?') THEN TRY_CAST({c} AS DECIMAL(18,2)) END)"
    if kind == INT:
        return f"(CASE WHEN regexp_full_match({c}, '[0-9]+') THEN TRY_CAST({c} AS INTEGER) END)"
    if kind == PERCENT:
        n = f"TRY_CAST(regexp_replace({c}, '%$', '') AS DECIMAL(24,8))"
        scaled = f"(CASE WHEN NOT suffix({c}, '%') AND {n} < 1 THEN {n} * 100 ELSE {n} END)"
        return f"(CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)%?') THEN TRY_CAST(round({scaled}, 4) AS DECIMAL(9,4)) END)"
    raise ValueError(kind)


def validated_sql(contract: EntityContract) -> str:
    """Rows with cleaned text (c_<col>), typed values (<col>) and ``errors``."""
    cleaned = ", ".join(f"{clean_field_sql(f)} AS {q('c_' + f.name)}" for f in contract.fields)
    typed = ", ".join(f"{typed_sql(f.kind, q('c_' + f.name))} AS {q(f.name)}" for f in contract.fields)
    checks = [f"CASE WHEN {q('c_' + contract.key)} IS NULL THEN '{contract.key}:required' END"]
    for f in contract.fields:
        if f.kind != TEXT:
            checks.append(f"CASE WHEN {q('c_' + f.name)} IS NOT NULL AND {typed_sql(f.kind, q('c_' + f.name))} IS NULL THEN '{f.name}:type' END")
    errors = f"list_filter([{', '.join(checks)}], lambda x: x IS NOT NULL)"
    return f"SELECT {typed}, {errors} AS errors FROM (SELECT {cleaned} FROM {contract.entity})"


def loaded_sql(contract: EntityContract) -> str:
    """One survivor per key among valid rows."""
    order = [f"{q(p)} DESC NULLS LAST" for p in contract.prefer]
    order += [f"{q(c)} ASC NULLS LAST" for c in contract.columns if c != contract.key and c not in contract.prefer]
    cols = ", ".join(q(c) for c in contract.columns)
    return (
        f"SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY {q(contract.key)} ORDER BY {', '.join(order)}) AS rn "
        f"FROM ({validated_sql(contract)}) WHERE len(errors) = 0) WHERE rn = 1"
    )


def load_counts_sql(contract: EntityContract) -> str:
    return (
        f"SELECT '{contract.entity}' AS entity, count(*) AS input_rows, "
        f"(SELECT count(*) FROM ({loaded_sql(contract)})) AS loaded_rows, "
        f"count(*) FILTER (WHERE len(errors) > 0) AS rejected_rows, "
        f"count(*) FILTER (WHERE len(errors) = 0) - (SELECT count(*) FROM ({loaded_sql(contract)})) AS dropped_rows "
        f"FROM ({validated_sql(contract)})"
    )


def lookup_sql(contract: EntityContract, value: str) -> str:
    return f"SELECT * FROM ({loaded_sql(contract)}) WHERE {q(contract.key)} = '{value}'"


LOADED_CUSTOMERS_SQL = loaded_sql(CUSTOMERS)
LOADED_ACCOUNTS_SQL = loaded_sql(ACCOUNTS)
LOADED_CARDS_SQL = loaded_sql(CARDS)
LOADED_LOANS_SQL = loaded_sql(LOANS)
LOADED_MERCHANTS_SQL = loaded_sql(MERCHANTS)
LOADED_BRANCHES_SQL = loaded_sql(BRANCHES)

LOAD_REPORT_SQL = " UNION ALL ".join(load_counts_sql(c) for c in (ACCOUNTS, BRANCHES, CARDS, CUSTOMERS, LOANS, MERCHANTS))

CUSTOMER_BY_ID_SQL = lookup_sql(CUSTOMERS, "CU0000000007")
ACCOUNT_BY_ID_SQL = lookup_sql(ACCOUNTS, "000000000001")
CARD_BY_ID_SQL = lookup_sql(CARDS, "CD00000000005")
LOAN_BY_ID_SQL = lookup_sql(LOANS, "LN0000000003")
MERCHANT_BY_ID_SQL = lookup_sql(MERCHANTS, "MC000042")
BRANCH_BY_ID_SQL = lookup_sql(BRANCHES, "BR0001")

CLEANED_CUSTOMERS_SQL = (
    "SELECT " + ", ".join(f"{clean_sql(clean_field_sql(f)) if f.case else clean_field_sql(f)} AS {q(f.name)}" for f in CUSTOMERS.fields) + " FROM customers"
)

ACCOUNTS_CAST_TO_CONTRACT_SQL = (
    "SELECT " + ", ".join(f"{typed_sql(f.kind, clean_sql(q(f.name)))} AS {q(f.name)}" for f in ACCOUNTS.fields) + " FROM accounts"
)

_CUSTOMER_CHECKS = (
    "list_filter([CASE WHEN customer_id IS NULL THEN 'customer_id:required' END, "
    + ", ".join(
        f"CASE WHEN {c} IS NOT NULL AND {typed_sql(k, c)} IS NULL THEN '{c}:type' END"
        for c, k in (("birth_date", DATE), ("created_at", TIMESTAMP), ("updated_at", TIMESTAMP))
    )
    + "], lambda x: x IS NOT NULL)"
)
CUSTOMER_RULE_ERRORS_SQL = (
    f"SELECT customer_id, birth_date, created_at, updated_at, {_CUSTOMER_CHECKS} AS errors FROM ("
    + "SELECT "
    + ", ".join(f"{clean_sql(q(c))} AS {q(c)}" for c in ("customer_id", "birth_date", "created_at", "updated_at"))
    + " FROM customers)"
)

_ACCOUNT_RULES = [("account_id:required", "account_id IS NULL")] + [
    (f"{f.name}:type", f"{f.name} IS NOT NULL AND {typed_sql(f.kind, f.name)} IS NULL") for f in ACCOUNTS.fields if f.kind != TEXT
]
ACCOUNT_REJECT_SUMMARY_SQL = (
    "WITH c AS (SELECT "
    + ", ".join(f"{clean_sql(q(c))} AS {q(c)}" for c in ACCOUNTS.columns)
    + " FROM accounts) "
    + " UNION ALL ".join(f"SELECT '{name}' AS rule, count(*) FILTER (WHERE {cond}) AS n_rows FROM c" for name, cond in _ACCOUNT_RULES)
    + " UNION ALL SELECT '*' AS rule, count(*) FILTER (WHERE "
    + " OR ".join(f"({cond})" for _, cond in _ACCOUNT_RULES)
    + ") AS n_rows FROM c"
)

_CARD_COLUMNS = ", ".join(q(c) for c in CARDS.columns if c != "card_id")
LATEST_CARD_ISSUE_SQL = (
    f"SELECT k AS card_id, {_CARD_COLUMNS} FROM (SELECT *, trim(card_id, {PAD_SQL}) AS k, row_number() OVER ("
    "PARTITION BY trim(card_id, " + PAD_SQL + ") ORDER BY "
    + typed_sql(DATE, "issued_on")
    + " DESC NULLS LAST, updated_at DESC NULLS LAST, "
    + ", ".join(f"{q(c)} ASC NULLS LAST" for c in CARDS.columns)
    + f") AS rn FROM cards WHERE card_id IS NOT NULL AND trim(card_id, {PAD_SQL}) NOT IN ('', 'NULL')) WHERE rn = 1"
)

CUSTOMER_ROW_COPIES_SQL = "SELECT *, count(*) AS n_copies FROM customers GROUP BY ALL"

MERCHANTS_RELOADED_SQL = "SELECT * FROM merchants"
