"""Each control gets made-up rows with a planted fault that it must return, beside rows that are right."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from settlr.plans import  profiling

D = Decimal
JAN, FEB, MAR = (dt.date(2025, m, 1) for m in (1, 2, 3))


def table(spark, spec, rows):
    """Rows with the columns of a stored table; what a row does not name is NULL."""
    schema = ", ".join(f"{n} {t.simpleString()}" for n, t in spec.columns)
    names = [n for n, _ in spec.columns]
    assert all(set(r) <= set(names) for r in rows)
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def test_valid_schedules_by_running_total(spark):
    """Two validities of one schedule overlap and count once; a validity that ends before it starts counts never."""
    day = dt.date(2025, 1, 31)
    tiers = spark.createDataFrame(
        [("s1", "g", "d", JAN, day), ("s1", "g", "d", dt.date(2025, 1, 15), FEB), ("s2", "g", "d", FEB, MAR),
         ("s3", "g", "d", MAR, JAN), ("s4", "other", "d", JAN, MAR), ("s5", None, "d", JAN, MAR)],
        "id_take_rate string, gerador string, cod_distribuidora string, dt_inicio_vigencia date, dt_fim_vigencia date")
    plants = spark.createDataFrame(
        [("g", f"u{k}", "d", m) for k in range(2) for m in (JAN, FEB, MAR, dt.date(2025, 4, 1))] + [(None, "u", "d", JAN)],
        "gerador string, usina string, cod_distribuidora string, dt_mes_referencia date")
    assert {tuple(r) for r in profiling.validity_coverage(plants, tiers).collect()} == {(1, 4), (2, 2), (0, 3)}
