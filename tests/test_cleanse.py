"""Column cleansing: text, dates, timestamps, cents, node ids and suffixes."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from settlr.functions import cleanse


def _one(spark, value, fn, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(fn(F.col("v")).alias("r")).first()["r"]


def test_clean_text(spark):
    assert _one(spark, "  a b\t\n", cleanse.clean_text) == "a b"
    assert _one(spark, " x ", cleanse.clean_text) == "x"
    assert _one(spark, "   ", cleanse.clean_text) is None
    assert _one(spark, "", cleanse.clean_text) is None
    assert _one(spark, None, cleanse.clean_text) is None
    assert _one(spark, " celpampa ", lambda c: cleanse.clean_text(c, upper=True)) == "CELPAMPA"
    assert _one(spark, " - ", lambda c: cleanse.clean_text(c, null_tokens=("-",))) is None


def test_parse_date(spark):
    assert _one(spark, " 2024-01-05 ", cleanse.parse_date) == dt.date(2024, 1, 5)
    for bad in ["2024/05", "2024-02-30", "2025", "2025-01", "2024-01-05 10:00:00", "", None, "n/d"]:
        assert _one(spark, bad, cleanse.parse_date) is None, bad


def test_parse_timestamp_is_utc_whatever_the_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame(
            [("2024-01-05 23:30:00.123456 UTC",), (" 2024-01-05 23:30:00 ",), ("2024-01-05",), ("x",), (None,)], "v string")
        got = df.select(F.unix_micros(cleanse.parse_timestamp("v")).alias("m"),
                        cleanse.utc_date(cleanse.parse_timestamp("v")).alias("d")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    base = int(dt.datetime(2024, 1, 5, 23, 30, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert [r["m"] for r in got] == [base + 123456, base, None, None, None]
    assert got[0]["d"] == dt.date(2024, 1, 5)


def test_decimal_text(spark):
    assert _one(spark, " 980.00 ", cleanse.parse_decimal_text) == Decimal("980.000000000")
    for bad in ["n/d", "R$ 1234,56", "", "  ", None, "1,5"]:
        assert _one(spark, bad, cleanse.parse_decimal_text) is None, bad


def test_cents(spark):
    assert _one(spark, 34002, cleanse.cents_to_money, "bigint") == Decimal("340.020000000")
    assert _one(spark, 34002, lambda c: cleanse.cents_to_money(c, truncate=True), "bigint") == 340
    assert _one(spark, None, cleanse.cents_to_money, "bigint") is None


def test_node_ids(spark):
    df = spark.createDataFrame([("Billing#bp_1#2024-01-01",), ("charge#abc",), ("plain",)], "v string")
    got = df.select(cleanse.node_type("v").alias("t"), cleanse.node_id("v").alias("i")).collect()
    assert [(r["t"], r["i"]) for r in got] == [
        ("billing", "bp_1#2024-01-01"), ("charge", "abc"), ("plain", "plain")]


def test_trailing_number(spark):
    assert _one(spark, "Usina29", cleanse.trailing_number) == 29
    assert _one(spark, "UFV Boa Vista 4", cleanse.trailing_number) == 4
    assert _one(spark, "Sem numero", cleanse.trailing_number) is None


def test_extract_suffix(spark):
    df = spark.createDataFrame([("bp_1#2024-03-01",), ("bp_2#2024-13-01",), ("no date",)], "v string")
    got = [r[0] for r in df.select(cleanse.extract_suffix("v", r"\d{4}-\d{2}-\d{2}", "date")).collect()]
    assert got == [dt.date(2024, 3, 1), None, None]
