"""Typed contracts for the six static entity snapshots.

A contract lists the columns an entity keeps, how each is cleaned and typed,
the key, and which version of a key survives deduplication.  Operators take a
contract as an argument and never hard-code a banking column, so a new entity
needs only a new contract.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.types import DataType, DateType, DecimalType, IntegerType, StringType, StructField, StructType, TimestampType

from ledgerline.functions import parse

# Column kinds: how a cleaned text cell becomes a typed value.
TEXT, DATE, TIMESTAMP, MONEY, PERCENT, INT = "text", "date", "timestamp", "money", "percent", "int"

KIND_TYPES: dict[str, DataType] = {
    TEXT: StringType(),
    DATE: DateType(),
    TIMESTAMP: TimestampType(),
    MONEY: DecimalType(18, 2),
    PERCENT: DecimalType(9, 4),
    INT: IntegerType(),
}

KIND_PARSERS = {
    DATE: parse.parse_date,
    TIMESTAMP: parse.parse_utc_timestamp,
    MONEY: parse.parse_money,
    PERCENT: parse.parse_percent,
    INT: parse.parse_int,
}


@dataclass(frozen=True)
class Field:
    """One contract column: its name, typed kind and cleaning."""

    name: str
    kind: str = TEXT
    case: str | None = None  # "lower" or "upper" for codes
    nfc: bool = False  # normalise names and e-mail addresses to Unicode NFC

    def typed(self, cleaned: Column) -> Column:
        """The typed value of an already cleaned cell."""
        if self.kind == TEXT:
            return cleaned
        return KIND_PARSERS[self.kind](cleaned)


@dataclass(frozen=True)
class EntityContract:
    """Columns, key and survivor rule of one entity snapshot.

    ``prefer`` lists columns whose greatest value wins among versions of a key
    (nulls rank lowest); the remaining columns then break ties, smallest first
    with nulls last.
    """

    entity: str
    key: str
    fields: tuple[Field, ...]
    prefer: tuple[str, ...] = field(default=())

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    def typed_schema(self) -> StructType:
        """The schema of the loaded (typed) table."""
        return StructType([StructField(f.name, KIND_TYPES[f.kind]) for f in self.fields])


CUSTOMERS = EntityContract(
    entity="customers",
    key="customer_id",
    fields=(
        Field("customer_id"),
        Field("full_name", nfc=True),
        Field("email", nfc=True),
        Field("phone"),
        Field("birth_date", DATE),
        Field("branch_id", case="upper"),
        Field("segment", case="lower"),
        Field("kyc_status", case="lower"),
        Field("created_at", TIMESTAMP),
        Field("updated_at", TIMESTAMP),
    ),
    prefer=("updated_at",),
)

ACCOUNTS = EntityContract(
    entity="accounts",
    key="account_id",
    fields=(
        Field("account_id"),
        Field("customer_id", case="upper"),
        Field("branch_id", case="upper"),
        Field("account_type", case="lower"),
        Field("currency", case="upper"),
        Field("status", case="lower"),
        Field("balance", MONEY),
        Field("opened_on", DATE),
        Field("closed_on", DATE),
        Field("updated_at", TIMESTAMP),
    ),
    prefer=("updated_at",),
)

CARDS = EntityContract(
    entity="cards",
    key="card_id",
    fields=(
        Field("card_id"),
        Field("account_id"),
        Field("card_type", case="lower"),
        Field("network", case="lower"),
        Field("masked_pan"),
        Field("credit_limit", MONEY),
        Field("status", case="lower"),
        Field("issued_on", DATE),
        Field("expires_on"),
        Field("updated_at", TIMESTAMP),
    ),
    prefer=("issued_on", "updated_at"),
)

LOANS = EntityContract(
    entity="loans",
    key="loan_id",
    fields=(
        Field("loan_id"),
        Field("customer_id"),
        Field("account_id"),
        Field("product", case="lower"),
        Field("principal", MONEY),
        Field("interest_rate", PERCENT),
        Field("term_months", INT),
        Field("start_date", DATE),
        Field("status", case="lower"),
        Field("updated_at", TIMESTAMP),
    ),
    prefer=("updated_at",),
)

MERCHANTS = EntityContract(
    entity="merchants",
    key="merchant_id",
    fields=(
        Field("merchant_id"),
        Field("merchant_name", nfc=True),
        Field("mcc"),
        Field("category", case="lower"),
        Field("city"),
        Field("country", case="upper"),
        Field("status", case="lower"),
        Field("onboarded_on", DATE),
        Field("updated_at", TIMESTAMP),
    ),
    prefer=("updated_at",),
)

BRANCHES = EntityContract(
    entity="branches",
    key="branch_id",
    fields=(
        Field("branch_id", case="upper"),
        Field("branch_name", nfc=True),
        Field("city"),
        Field("region", case="lower"),
        Field("opened_on", DATE),
        Field("phone"),
    ),
    prefer=(),
)

ENTITIES: dict[str, EntityContract] = {
    c.entity: c for c in (ACCOUNTS, BRANCHES, CARDS, CUSTOMERS, LOANS, MERCHANTS)
}

