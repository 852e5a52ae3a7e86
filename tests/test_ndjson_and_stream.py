"""JSON-lines round trip and continuous landing registration."""

from __future__ import annotations

import datetime as dt
import os
import sqlite3
from decimal import Decimal


from settlr.sources import ndjson


def _same_multiset(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_roundtrip_keeps_every_value(spark, scratch_dir):
    rows = [
        (2**60, 1.5, Decimal("123.456789012"), bytearray(b"\x00\xff"), dt.datetime(2024, 1, 1, 23, 59, 59, 123456),
         "ção \"quoted\" \\ tab\t", True),
        (-(2**53), float("nan"), None, None, None, "", False),
        (2**53 - 1, float("inf"), Decimal("-0.000000001"), bytearray(b""), dt.datetime(1999, 12, 31), "  padded  ", None),
        (None, float("-inf"), None, None, None, None, None),
        (None, float("-inf"), None, None, None, None, None),
    ]
    df = spark.createDataFrame(
        rows, "big bigint, x double, d decimal(38,9), b binary, ts timestamp, s string, flag boolean")
    back = ndjson.ndjson_roundtrip(spark, df, os.path.join(scratch_dir, "rt"))
    assert back.schema == df.schema
    assert _same_multiset(df, back)
    text = spark.read.text(os.path.join(scratch_dir, "rt")).collect()
    assert any('"big":"1152921504606846976"' in r["value"] for r in text)
    assert all('"d":' in r["value"] for r in text)


def test_roundtrip_of_raw_billings_with_odd_rows(spark, data_dir, scratch_dir):
    raw = spark.read.parquet(os.path.join(data_dir, "odd", "finance_billings.parquet"))
    back = ndjson.ndjson_roundtrip(spark, raw, os.path.join(scratch_dir, "billings"))
    assert back.count() == raw.count()
    assert _same_multiset(raw, back)


def test_malformed_line_fails_the_read(spark, scratch_dir):
    path = os.path.join(scratch_dir, "bad")
    os.makedirs(path)
    with open(os.path.join(path, "part.json"), "w") as fh:
        fh.write('{"a": "1"}\n{not json\n')
    schema = spark.createDataFrame([], "a bigint").schema
    try:
        ndjson.read_json_lines(spark, path, schema).collect()
        raised = False
    except Exception:
        raised = True
    assert raised


def _db(marker: str) -> bytes:
    con = sqlite3.connect(":memory:")
    con.execute("CREATE TABLE t (v TEXT)")
    con.execute("INSERT INTO t VALUES (?)", (marker,))
    con.commit()
    return con.serialize()
