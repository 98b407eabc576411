"""Cleaning, typing and validation of entity snapshots (one pass, no shuffle).

``clean_snapshot`` trims cells, nulls missing-value tokens and normalises
Unicode and the case of codes.  ``validate_snapshot`` adds the typed columns and
an ``errors`` array listing broken rules, so valid and rejected rows can be
split without a second pass over the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import clean_cell, nfc, null_if_token
from ledgerline.operators.contracts import TEXT, EntityContract, Field

ORIGINAL = "_original"
ERRORS = "errors"


def select_by_name(df: DataFrame, columns: list[str]) -> DataFrame:
    """Select columns by header name, failing clearly when one is missing."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"snapshot lacks contract columns {missing}; it has {df.columns}")
    return df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in columns])


def clean_field(f: Field, c: Column) -> Column:
    """Trim, null tokens, then NFC and case as the contract asks."""
    out = clean_cell(c)
    if f.nfc:
        out = nfc(out)
    if f.case == "lower":
        out = F.lower(out)
    elif f.case == "upper":
        out = F.upper(out)
    return out


def clean_snapshot(df: DataFrame, contract: EntityContract) -> DataFrame:
    """All contract columns as cleaned text, one row per input row.

    A code such as ``Null`` becomes a missing-value token only by its change of
    case, so codes are checked again; cleaning twice then changes nothing.
    """
    src = select_by_name(df, contract.columns)
    once = lambda f: clean_field(f, F.col(f.name))
    return src.select(*[(null_if_token(once(f)) if f.case else once(f)).alias(f.name) for f in contract.fields])


def rule_checks(contract: EntityContract, cleaned: dict[str, Column], typed: dict[str, Column]) -> list[tuple[str, Column]]:
    """(rule name, broken?) pairs in contract order: the key is required, typed cells must parse."""
    checks = [(f"{contract.key}:required", cleaned[contract.key].isNull())]
    for f in contract.fields:
        if f.kind != TEXT:
            checks.append((f"{f.name}:type", cleaned[f.name].isNotNull() & typed[f.name].isNull()))
    return checks


def errors_column(checks: list[tuple[str, Column]]) -> Column:
    """Array of broken rule names, empty (never null) for a valid row."""
    return F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in checks]))


def validate_snapshot(df: DataFrame, contract: EntityContract, keep_original: bool = True) -> DataFrame:
    """Typed contract columns plus ``errors`` (and the original text, for rejects).

    The cleaned text is computed once in a first projection and typed in a
    second; Catalyst fuses both into one code-generated stage.
    """
    src = select_by_name(df, contract.columns)
    cleaned_cols = [clean_field(f, F.col(f.name)).alias(f.name) for f in contract.fields]
    extra = [F.struct(*[F.col(c) for c in contract.columns]).alias(ORIGINAL)] if keep_original else []
    cleaned = src.select(*cleaned_cols, *extra)
    cleaned_map = {f.name: F.col(f.name) for f in contract.fields}
    typed_map = {f.name: f.typed(F.col(f.name)) for f in contract.fields}
    checks = rule_checks(contract, cleaned_map, typed_map)
    keep = [ORIGINAL] if keep_original else []
    return cleaned.select(
        *[typed_map[f.name].alias(f.name) for f in contract.fields],
        errors_column(checks).alias(ERRORS),
        *keep,
    )


def valid_rows(validated: DataFrame, contract: EntityContract) -> DataFrame:
    return validated.filter(F.size(ERRORS) == 0).select(*contract.columns)


def rejected_rows(validated: DataFrame, contract: EntityContract) -> DataFrame:
    """Rejected rows with their original text and the names of the broken rules."""
    return validated.filter(F.size(ERRORS) > 0).select(
        *[F.col(f"{ORIGINAL}.{c}").alias(c) for c in contract.columns], F.col(ERRORS)
    )
