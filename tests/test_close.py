"""The whole close: rerun after success and after a stop gives the same published report."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from settlr.plans import close
from settlr.sinks.tables import read_table
from settlr.sources.raw import read_raw

AS_OF = dt.date(2025, 11, 30)
T1 = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2025, 12, 2, tzinfo=dt.timezone.utc)


def _rows(df):
    cols = [c for c in df.columns if c != "processado_em"]
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def raw(spark, data_dir):
    return read_raw(spark, os.path.join(data_dir, "sf0.001"))


def test_rerun_after_success_changes_nothing(spark, raw, scratch_dir):
    first = close.run_monthly_close(spark, raw, scratch_dir, AS_OF, T1)
    first_rows = _rows(first)
    assert first_rows
    second = close.run_monthly_close(spark, raw, scratch_dir, AS_OF, T2)
    assert _rows(second) == first_rows
    assert {r["processado_em"] for r in second.collect()} == {T1.replace(tzinfo=None)}
