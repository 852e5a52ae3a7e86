"""The change log on made-up records, worked out by hand."""

from __future__ import annotations

import datetime as dt

from settlr.plans.change_log import changed_fields

L1, L2, L3 = (dt.datetime(2026, 1, d) for d in (5, 12, 19))


def test_changes_between_loads(spark):
    rows = [
        (" billing#1", "waiting", 10, "", "t1", L1), ("billing#1", "paid ", 10, None, "t2", L2), ("billing#1", "paid", 12, "x", "t3", L3),
        ("billing#1", "paid ", 10, None, "t2", L2),  # an exact repeat
        ("billing#2", "paid", None, "x", "t1", L1), ("billing#2", "paid", None, "x", "t9", L3),  # absent from one load
        ("Billing#2", "open", 1, "x", "t1", L2), (None, "a", 1, "x", "t1", L1), (" ", "b", 1, "x", "t1", L2),
    ]
    table = spark.createDataFrame(rows, "source string, status string, amount bigint, Note string, ingestion_time string, "
                                        "_ingested_at timestamp")
    assert sorted(tuple(r) for r in changed_fields(table, "finance_billings").collect()) == [
        ("finance_billings", "billing#1", L2, L1, ["status"]),
        ("finance_billings", "billing#1", L3, L2, ["Note", "amount"]),
    ]
