"""Reference SQL (DuckDB dialect) for the transaction jobs.

Message validity, cleaning and the first-delivery rule are stated once in
``MESSAGE_FIELDS_CTE``, ``VALIDATED_MESSAGES_CTE`` and
``STORED_TRANSACTIONS_SQL``; the reports build on them.
"""

from __future__ import annotations

PAD = "' ' || chr(9)"
ISO_INSTANT = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?"
PLAIN_DECIMAL = r"[+-]?[0-9]+(\.[0-9]+)?"
TEXT_FIELDS = ["transaction_id", "account_id", "merchant_id", "txn_type", "channel", "currency", "status", "description"]
TRANSACTION_COLUMNS = "transaction_id, account_id, merchant_id, txn_type, channel, amount, currency, status, txn_ts, description"


def _text(name: str) -> str:
    return f"json_extract_string(j, '$.{name}')"


def _iso(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '{ISO_INSTANT}') THEN TRY_CAST({expr} AS TIMESTAMPTZ) END)"


# Parsed messages: a valid JSON object without repeated names (is_obj), with
# each field's JSON type and text.
MESSAGE_FIELDS_CTE = (
    "msg AS (SELECT *, TRY_CAST(msg_value AS JSON) AS j FROM txn_messages), "
    "fields AS (SELECT *, "
    "coalesce(json_type(j) = 'OBJECT' AND len(json_keys(j)) = len(list_distinct(json_keys(j))), false) AS is_obj, "
    "json_type(j, '$.transaction_id') AS t_tid, json_type(j, '$.amount') AS t_amount, json_type(j, '$.txn_ts') AS t_ts, "
    + ", ".join(f"{_text(n)} AS s_{n}" for n in TEXT_FIELDS + ["amount", "txn_ts"])
    + " FROM msg)"
)

REASON_SQL = (
    "CASE WHEN NOT is_obj THEN 'malformed_json' "
    "WHEN t_tid IS NULL OR t_tid = 'NULL' THEN 'missing_transaction_id' "
    "WHEN t_tid <> 'VARCHAR' THEN 'transaction_id_not_string' "
    f"WHEN trim(s_transaction_id, {PAD}) = '' THEN 'empty_transaction_id' "
    "WHEN NOT (t_amount IS NULL OR t_amount = 'NULL' OR t_amount IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') "
    f"OR (t_amount = 'VARCHAR' AND regexp_full_match(trim(s_amount, {PAD}), '{PLAIN_DECIMAL}'))) THEN 'bad_amount' "
    f"WHEN NOT (t_ts IS NULL OR t_ts = 'NULL' OR (t_ts = 'VARCHAR' AND {_iso(f'trim(s_txn_ts, {PAD})')} IS NOT NULL)) THEN 'bad_txn_ts' "
    "END"
)

VALIDATED_MESSAGES_CTE = MESSAGE_FIELDS_CTE + f", validated AS (SELECT *, ({REASON_SQL}) AS reason FROM fields)"

CLEANED_MESSAGES_CTE = (
    VALIDATED_MESSAGES_CTE
    + ", cleaned AS (SELECT msg_partition, msg_offset, published_at, "
    + ", ".join(f"NULLIF(trim(s_{n}, {PAD}), '') AS {n}" for n in TEXT_FIELDS[:5])
    + f", TRY_CAST(round(TRY_CAST(trim(s_amount, {PAD}) AS DECIMAL(38,6)), 2) AS DECIMAL(18,2)) AS amount, "
    + ", ".join(f"NULLIF(trim(s_{n}, {PAD}), '') AS {n}" for n in TEXT_FIELDS[5:7])
    + f", {_iso(f'trim(s_txn_ts, {PAD})')} AS txn_ts, NULLIF(trim(s_description, {PAD}), '') AS description "
    + "FROM validated WHERE reason IS NULL)"
)

STORED_TRANSACTIONS_CTE = (
    CLEANED_MESSAGES_CTE
    + f", stored AS (SELECT {TRANSACTION_COLUMNS} FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id "
    "ORDER BY published_at, msg_partition, msg_offset) AS rn FROM cleaned) WHERE rn = 1)"
)

STAGING_CTE = (
    STORED_TRANSACTIONS_CTE
    + f", staging AS (SELECT {TRANSACTION_COLUMNS}, CAST(timezone('UTC', txn_ts) AS DATE) AS txn_date, "
    "CASE WHEN txn_type IN ('deposit', 'transfer_in', 'refund') THEN 'in' "
    "WHEN txn_type IN ('purchase', 'transfer_out', 'withdrawal', 'fee') THEN 'out' END AS direction FROM stored)"
)

MESSAGE_VALIDATION_SQL = (
    f"WITH {VALIDATED_MESSAGES_CTE} SELECT msg_partition, msg_offset, "
    f"CASE WHEN reason IS NULL THEN trim(s_transaction_id, {PAD}) END AS transaction_id, reason IS NULL AS is_valid, reason FROM validated"
)

DEAD_LETTER_MESSAGES_SQL = (
    f"WITH {VALIDATED_MESSAGES_CTE} SELECT msg_partition, msg_offset, msg_key, msg_value, published_at, reason "
    "FROM validated WHERE reason IS NOT NULL"
)

CLEANED_MESSAGES_SQL = f"WITH {CLEANED_MESSAGES_CTE} SELECT msg_partition, msg_offset, {TRANSACTION_COLUMNS} FROM cleaned"

STORED_TRANSACTIONS_SQL = f"WITH {STORED_TRANSACTIONS_CTE} SELECT * FROM stored"

TRANSACTION_BY_ID_SQL = f"WITH {STORED_TRANSACTIONS_CTE} SELECT * FROM stored WHERE transaction_id = 'TX000000000042'"

STAGING_TRANSACTIONS_SQL = f"WITH {STAGING_CTE} SELECT * FROM staging"

ACCOUNT_STATEMENT_SQL = (
    f"WITH {STAGING_CTE} SELECT *, row_number() OVER (ORDER BY txn_ts DESC NULLS LAST, transaction_id) AS seq "
    "FROM staging WHERE account_id = '000000000001' AND txn_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'"
)

MERCHANT_RUNNING_TOTALS_SQL = (
    f"WITH {STORED_TRANSACTIONS_CTE} SELECT merchant_id, currency, count(*) AS txn_count, "
    "CAST(sum(amount) AS DECIMAL(18,2)) AS total_amount FROM stored WHERE merchant_id IS NOT NULL GROUP BY ALL"
)

DAILY_VOLUME_SQL = (
    f"WITH {STORED_TRANSACTIONS_CTE} SELECT CAST(timezone('UTC', txn_ts) AS DATE) AS txn_date, currency, count(*) AS txn_count, "
    "CAST(sum(amount) AS DECIMAL(18,2)) AS total_amount FROM stored GROUP BY ALL"
)

REDELIVERY_SQL = (
    "SELECT deliveries, count(*) AS n_values, deliveries * count(*) AS n_messages "
    "FROM (SELECT msg_value, count(*) AS deliveries FROM txn_messages GROUP BY msg_value) GROUP BY deliveries"
)

DEAD_LETTERS_PER_DAY_SQL = (
    f"WITH {VALIDATED_MESSAGES_CTE} SELECT CAST(timezone('UTC', published_at) AS DATE) AS publish_date, reason, "
    "count(*) AS n_messages FROM validated WHERE reason IS NOT NULL GROUP BY ALL"
)

LATE_MESSAGES_SQL = (
    f"WITH {MESSAGE_FIELDS_CTE}, t AS (SELECT published_at, "
    f"CASE WHEN is_obj AND t_ts = 'VARCHAR' THEN {_iso(f'trim(s_txn_ts, {PAD})')} END AS ts FROM fields) "
    "SELECT CAST(timezone('UTC', published_at) AS DATE) AS publish_date, count(*) AS n_messages, "
    "count(*) FILTER (WHERE epoch_us(published_at) - epoch_us(ts) > 86400000000) AS n_late, "
    "max(CAST(floor((epoch_us(published_at) - epoch_us(ts)) / 1000000) AS BIGINT)) AS max_delay_seconds FROM t GROUP BY 1"
)

TOPIC_PARTITIONS_SQL = (
    "SELECT msg_partition, count(*) AS n_messages, min(msg_offset) AS min_offset, max(msg_offset) AS max_offset, "
    "min(published_at) AS first_published, max(published_at) AS last_published, "
    "count(*) FILTER (WHERE msg_key IS NULL) AS n_null_keys FROM txn_messages GROUP BY msg_partition"
)

LEDGER_AS_RAW_CTE = (
    "ledger_raw AS (SELECT DISTINCT "
    + ", ".join(
        f"NULLIF(trim({c}, {PAD}), '') AS {c}" if c not in ("amount", "txn_ts") else (
            "TRY_CAST(round(TRY_CAST(amount AS DECIMAL(38,6)), 2) AS DECIMAL(18,2)) AS amount" if c == "amount" else "txn_ts"
        )
        for c in TRANSACTION_COLUMNS.split(", ")
    )
    + " FROM txn_ledger)"
)

LEDGER_BACKFILL_SQL = f"WITH {LEDGER_AS_RAW_CTE} SELECT * FROM ledger_raw"

LEDGER_DISTINCT_SQL = "SELECT DISTINCT * FROM txn_ledger"

STREAM_VS_SOURCE_SQL = (
    f"WITH {STORED_TRANSACTIONS_CTE}, {LEDGER_AS_RAW_CTE} SELECT CASE WHEN s.transaction_id IS NULL THEN 'source_only' "
    "WHEN l.transaction_id IS NULL THEN 'stream_only' WHEN "
    + " AND ".join(f"s.{c} IS NOT DISTINCT FROM l.{c}" for c in TRANSACTION_COLUMNS.split(", ")[1:])
    + " THEN 'same' ELSE 'changed' END AS status, count(*) AS n_transactions "
    "FROM stored s FULL OUTER JOIN ledger_raw l ON s.transaction_id = l.transaction_id GROUP BY 1"
)

LEDGER_POSITION_SQL = (
    "SELECT row_number() OVER (ORDER BY created_at, transaction_id) - 1 AS pos, transaction_id, created_at FROM txn_ledger"
)

TOPIC_MESSAGES_SQL = "SELECT msg_partition, msg_offset, msg_key, msg_value, published_at FROM txn_messages"
