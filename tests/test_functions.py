"""Cleaning and strict parsing of text cells."""

from __future__ import annotations

import datetime as dt
import unicodedata
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.functions import parse
from ledgerline.functions.text import clean_cell, is_blank_key, nfc
from ledgerline.operators.conform import clean_snapshot
from ledgerline.operators.contracts import CUSTOMERS


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("x")).first().x


def test_money_forms(spark):
    assert _one(spark, parse.parse_money, "-1234.5") == Decimal("-1234.50")
    assert _one(spark, parse.parse_money, "+7") == Decimal("7.00")
    for bad in ("1,234.00", "abc", "12O.00", "1.2.3", "1.234", "--"):
        assert _one(spark, parse.parse_money, bad) is None


def test_dates_reject_impossible_and_other_formats(spark):
    assert _one(spark, parse.parse_date, "2024-02-29") == dt.date(2024, 2, 29)
    for bad in ("2024-02-31", "2024-13-01", "27/06/1987", "2024-1-5"):
        assert _one(spark, parse.parse_date, bad) is None


def test_timestamps_are_utc_instants(spark):
    got = _one(spark, parse.parse_utc_timestamp, "2024-01-02 03:04:05")
    assert got == dt.datetime(2024, 1, 2, 3, 4, 5)  # the test session runs in UTC
    assert _one(spark, parse.parse_utc_timestamp, "2024-01-02T03:04:05") is None
    assert _one(spark, parse.parse_iso_instant, "2024-01-01T03:01:43.366723Z") == dt.datetime(2024, 1, 1, 3, 1, 43, 366723)
    assert _one(spark, parse.parse_iso_instant, "2024-01-01T07:00:00+07:00") == dt.datetime(2024, 1, 1, 0, 0)
    assert _one(spark, parse.parse_iso_instant, "yesterday") is None


def test_percent_scales_fractions(spark):
    assert _one(spark, parse.parse_percent, "7.65%") == Decimal("7.6500")
    assert _one(spark, parse.parse_percent, "0.0765") == Decimal("7.6500")
    assert _one(spark, parse.parse_percent, "12.5") == Decimal("12.5000")
    assert _one(spark, parse.parse_percent, "abc") is None


def test_round_money_half_up(spark):
    assert _one(spark, parse.round_money, "2.675") == Decimal("2.68")
    assert _one(spark, parse.round_money, 0.125, "v double") == Decimal("0.13")


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 30),)], "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Ho_Chi_Minh")
    try:
        assert df.select(parse.utc_date("t").alias("d")).first().d == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_clean_cell_tokens_and_padding(spark):
    assert _one(spark, clean_cell, " \tabc \t") == "abc"
    for token in ("", "  ", "NULL", "null", "N/A", "n/a", "NA", "NaN", "nan", "None", "#N/A", "<NA>", "\tNULL "):
        assert _one(spark, clean_cell, token) is None
    assert _one(spark, clean_cell, "Null") == "Null"
    assert _one(spark, clean_cell, "-") == "-"


def test_nfc_composes(spark):
    decomposed = unicodedata.normalize("NFD", "Nguyễn Thị Ánh")
    assert _one(spark, nfc, decomposed) == unicodedata.normalize("NFC", decomposed)
    assert _one(spark, nfc, None) is None


def test_blank_keys(spark):
    rows = [(v,) for v in (None, "", " ", "\t", "NULL", " NULL ", "null", "K1")]
    got = [r.b for r in spark.createDataFrame(rows, "v string").select(is_blank_key("v").alias("b")).collect()]
    assert got == [True, True, True, True, True, True, False, False]


def test_cleaning_is_idempotent(spark):
    rows = [
        ("CU1", unicodedata.normalize("NFD", " Âu Ngọc "), "A@B.C", "0123", "2001-01-01", " br0001", "RETAIL ", "Verified", "2020-01-01 00:00:00", None),
        (" NULL", "n/a", None, "", "27/06/1987", "BR0002\t", "sme", "#N/A", "bad", "2020-01-01 00:00:00"),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in CUSTOMERS.columns))
    once = clean_snapshot(df, CUSTOMERS)
    twice = clean_snapshot(once, CUSTOMERS)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
    first = once.filter(F.col("customer_id") == "CU1").first()
    assert (first.branch_id, first.segment, first.kyc_status) == ("BR0001", "retail", "verified")
