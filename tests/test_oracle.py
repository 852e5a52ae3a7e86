"""Raw-table profiles against their reference SQL, run by DuckDB over the same Parquet files."""

from __future__ import annotations

import os
from decimal import Decimal

import duckdb
import pytest

from settlr.plans import profiling, trusted
from settlr.sources.raw import RAW_TABLES, read_raw


def _norm(rows):
    out = []
    for r in rows:
        out.append(tuple(float(v) if isinstance(v, (float, Decimal)) else v for v in r))
    return sorted(out, key=lambda t: tuple((v is None, str(v)) for v in t))


@pytest.fixture(scope="module")
def sf_dir(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def duck(sf_dir):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf_dir, t + '.parquet')}')")
    return con


def _t(name, columns=None):
    build, source = trusted.BUILDERS[name]
    return lambda raw: build(raw[source], columns)
def _instruments(raw):
    return trusted.payment_instruments(_t("bank_slip")(raw), _t("pix")(raw), _t("finance_edge")(raw))


def test_sketch_counts_are_close_to_exact(spark, sf_dir):
    raw = read_raw(spark, sf_dir)["finance_relations"]
    got = {r["item"]: r["qtd_distintos_aprox"] for r in profiling.approx_key_profile(raw).collect()}
    exact = {"source": raw.select("source").dropna().distinct().count(),
             "target": raw.select("target").dropna().distinct().count(),
             "source+target": raw.select("source", "target").dropna().distinct().count()}
    for item, n in exact.items():
        if n < 1000:
            assert got[item] == n
        else:
            assert abs(got[item] - n) <= 0.05 * n


