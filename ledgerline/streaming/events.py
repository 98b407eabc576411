"""Validation and cleaning of transaction messages, the same for batch and stream.

A message is valid when ``msg_value`` is one JSON object without repeated
field names, ``transaction_id`` is a JSON string that is not empty after
trimming, ``amount`` is absent, null, a number or a string holding a plain
decimal, and ``txn_ts`` is absent, null or an ISO-8601 timestamp.  Extra
fields are ignored.  The first failed check names the rejection reason.

Parsing uses Spark's variant type (``try_parse_json``), which rejects broken
JSON and repeated names and keeps each field's JSON type, so a numeric id is
told apart from a string one.  Everything is a stateless column expression,
so a streaming micro-batch and a batch over the whole topic give the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, LongType, TimestampType

from ledgerline.functions.parse import PLAIN_DECIMAL_RE, parse_iso_instant, round_money
from ledgerline.functions.text import trim_pad
from ledgerline.operators.dedup import keep_first_per_key
from ledgerline.sources.files import spread_partitions

TOPIC_COLUMNS = ["msg_partition", "msg_offset", "msg_key", "msg_value", "published_at"]
TOPIC_SCHEMA = "msg_partition int, msg_offset bigint, msg_key string, msg_value string, published_at timestamp"

TEXT_FIELDS = ["transaction_id", "account_id", "merchant_id", "txn_type", "channel", "currency", "status", "description"]
_READ_FIELDS = [*TEXT_FIELDS, "amount", "txn_ts"]
TRANSACTION_COLUMNS = [
    "transaction_id",
    "account_id",
    "merchant_id",
    "txn_type",
    "channel",
    "amount",
    "currency",
    "status",
    "txn_ts",
    "description",
]
TRANSACTION_SCHEMA = (
    "transaction_id string, account_id string, merchant_id string, txn_type string, channel string, "
    "amount decimal(18,2), currency string, status string, txn_ts timestamp, description string"
)

# Rejection reasons, in the order the checks apply.
REASONS = (
    "malformed_json",
    "missing_transaction_id",
    "transaction_id_not_string",
    "empty_transaction_id",
    "bad_amount",
    "bad_txn_ts",
)

_NUMERIC_VARIANT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "DECIMAL")
_V = "_v"

# A message is parsed as the first of two array elements: the parser stops after the
# first complete value, so anything that follows an object would go unnoticed otherwise.
_END = "end of message"
# Fields read from each message: JSON type of the checked ones, text of all.
_TYPED_FIELDS = ("transaction_id", "amount", "txn_ts")


def _is_numeric_type(t: Column) -> Column:
    cond = F.lit(False)
    for prefix in _NUMERIC_VARIANT_TYPES:
        cond = cond | t.startswith(prefix)
    return cond


def _clean_text(c: Column) -> Column:
    t = trim_pad(c)
    return F.when(t != "", t)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Topic rows plus, per message, the JSON type and text of every field used.

    The JSON is parsed once per message and its fields are extracted together.  The
    extracted columns then pass through a one-element generator, which keeps
    the optimizer from copying the parse and extraction expressions into
    filters pushed below it (it would otherwise re-evaluate them for every
    reference).  Later steps only read the cheap extracted columns.
    """
    parsed = spread_partitions(messages).select(*[F.col(c) for c in TOPIC_COLUMNS], F.try_parse_json(F.concat(F.lit("["), "msg_value", F.lit(f',"{_END}"]'))).alias(_V))
    alone = F.try_variant_get(F.col(_V), "$[1]", "string").eqNullSafe(F.lit(_END)) & F.variant_get(F.col(_V), "$[2]", "variant").isNull()
    # One pass over the object's fields for all types and one for all texts.
    fields = lambda names, kind: F.try_variant_get(F.col(_V), "$[0]", f"struct<{', '.join(f'{name}: {kind}' for name in names)}>")
    extracted = [alone.alias("_parsed"), fields(_TYPED_FIELDS, "variant").alias("_typed"), fields(_READ_FIELDS, "string").alias("_text")]
    fenced = parsed.select(F.explode(F.array(F.struct(*[F.col(c) for c in TOPIC_COLUMNS], *extracted))).alias("_m"))
    types = [F.schema_of_variant(F.col(f"_m._typed.{name}")).alias(f"_type_{name}") for name in _TYPED_FIELDS]
    texts = [F.col(f"_m._text.{name}").alias(f"_text_{name}") for name in _READ_FIELDS]
    return fenced.select(*[F.col(f"_m.{c}") for c in [*TOPIC_COLUMNS, "_parsed"]], *types, *texts)


def with_reason(messages: DataFrame) -> DataFrame:
    """Topic rows plus extracted fields, ``is_valid``, ``reason`` and the trimmed
    ``transaction_id`` of valid messages."""
    fields = parse_messages(messages)
    tid_type, amount_type, ts_type = (F.col(f"_type_{n}") for n in _TYPED_FIELDS)
    is_object = F.col("_parsed") & F.col("msg_value").rlike(r"^\s*\{")
    tid_text = trim_pad(F.col("_text_transaction_id"))
    amount_ok = (
        amount_type.isNull()
        | (amount_type == "VOID")
        | _is_numeric_type(amount_type)
        | ((amount_type == "STRING") & F.coalesce(trim_pad(F.col("_text_amount")).rlike(PLAIN_DECIMAL_RE), F.lit(False)))
    )
    ts_ok = ts_type.isNull() | (ts_type == "VOID") | ((ts_type == "STRING") & parse_iso_instant(trim_pad(F.col("_text_txn_ts"))).isNotNull())
    reason = (
        F.when(~is_object, F.lit(REASONS[0]))
        .when(tid_type.isNull() | (tid_type == "VOID"), F.lit(REASONS[1]))
        .when(tid_type != "STRING", F.lit(REASONS[2]))
        .when(tid_text == "", F.lit(REASONS[3]))
        .when(~amount_ok, F.lit(REASONS[4]))
        .when(~ts_ok, F.lit(REASONS[5]))
    )
    out = fields.withColumn("reason", reason)
    return out.withColumns(
        {
            "is_valid": F.col("reason").isNull(),
            "transaction_id": F.when(F.col("reason").isNull(), tid_text),
        }
    )


def event_validate(messages: DataFrame) -> DataFrame:
    """One row per message: its position, trimmed id if valid, validity and reason."""
    return with_reason(messages).select("msg_partition", "msg_offset", "transaction_id", "is_valid", "reason")


def rows_for_sinks(validated: DataFrame) -> DataFrame:
    """Validated messages reduced to what ``dead_letter_rows`` and ``cleaned_transactions`` read.

    Most messages are valid and needn't be kept as text beside their fields.
    """
    message = [F.when(~F.col("is_valid"), F.col(c)).alias(c) for c in ("msg_key", "msg_value")]
    return validated.select("msg_partition", "msg_offset", "published_at", *message, "is_valid", "reason", *[f"_text_{name}" for name in _READ_FIELDS])


def dead_letter_rows(validated: DataFrame) -> DataFrame:
    """Invalid messages exactly as delivered, with the rejection reason."""
    return validated.filter(~F.col("is_valid")).select(*TOPIC_COLUMNS, "reason")


def cleaned_transactions(validated: DataFrame, keep_position: bool = True) -> DataFrame:
    """Valid messages as typed transaction rows (text trimmed, empty as null,
    amount rounded half up to cents, ``txn_ts`` as a UTC instant)."""
    valid = validated.filter(F.col("is_valid"))
    cols = {name: _clean_text(F.col(f"_text_{name}")) for name in TEXT_FIELDS}
    cols["amount"] = round_money(trim_pad(F.col("_text_amount")))
    cols["txn_ts"] = parse_iso_instant(trim_pad(F.col("_text_txn_ts")))
    position = [F.col("msg_partition"), F.col("msg_offset"), F.col("published_at")] if keep_position else []
    return valid.select(*position, *[cols[c].alias(c) for c in TRANSACTION_COLUMNS])


def transaction_clean(messages: DataFrame) -> DataFrame:
    """One typed row per valid message, keyed by its topic position."""
    return cleaned_transactions(with_reason(messages)).select("msg_partition", "msg_offset", *TRANSACTION_COLUMNS)


FIRST_DELIVERY: list[tuple[str, DataType]] = [
    ("published_at", TimestampType()),
    ("msg_partition", IntegerType()),
    ("msg_offset", LongType()),
]


def first_delivery_per_id(cleaned: DataFrame) -> DataFrame:
    """One row per transaction id: the earliest (published_at, partition, offset).

    A grouped minimum, combined map-side, so a transaction redelivered many
    times never concentrates in one task.
    """
    order = [(F.col(c), t, False) for c, t in FIRST_DELIVERY]
    return keep_first_per_key(cleaned, "transaction_id", order)


def stored_transactions(messages: DataFrame) -> DataFrame:
    """The raw transactions table a full consumer run produces, computed in batch."""
    return first_delivery_per_id(cleaned_transactions(with_reason(messages))).select(*TRANSACTION_COLUMNS)
