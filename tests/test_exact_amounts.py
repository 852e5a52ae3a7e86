"""Amounts beyond a trillion, differences in the ninth place and missing producers, worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from settlr.functions.types import div, mul
from settlr.operators.contract import TableSpec
from settlr.plans import  profiling
from settlr.sinks.tables import full_refresh
from pyspark.sql.types import DateType, LongType

D = Decimal


@pytest.mark.parametrize(("a", "b", "product"), [
    ("10000000000000.000000001", "0.123456789", "1234567890000.000000000"),
    ("20000000000000", "1.5", "30000000000000"),
    ("-3.000000001", "0.5", "-1.500000001"),
    ("3.000000001", "-0.5", "-1.500000001"),
    ("2", "12000000000.000000001", "24000000000.000000002"),
])
def test_products_keep_nine_places(spark, a, b, product):
    row = spark.createDataFrame([(D(a), D(b))], "a decimal(38,9), b decimal(38,9)")
    assert row.select(mul(F.col("a"), F.col("b"))).first()[0] == D(product)


def test_quotients_never_abort(spark):
    rows = spark.createDataFrame([(D("10000000000000"), D(4)), (D(1), D(3)), (D(1), D(0)), (None, D(1))],
                                 "a decimal(38,9), b decimal(38,9)")
    found = [r[0] for r in rows.select(div(F.col("a"), F.col("b"))).collect()]
    assert found == [D("2500000000000"), D("0.333333333"), None, None]


@pytest.mark.parametrize(("a", "b", "quotient"), [
    ("10000000000000", "30000000000000", "0.333333333"),
    ("20000000000000", "30000000000000", "0.666666667"),
    ("-20000000000000", "30000000000000", "-0.666666667"),
    ("2000000000000000000000000", "3", "666666666666666666666666.666666667"),
    ("1", "8000000000", "0.000000000"),
    ("1", "2000000000", "0.000000001"),
    ("0.000000001", "0.000000002", "0.500000000"),
    ("9999999999.999999999", "10000000000", "1.000000000"),
    ("5", "1000000000000", "0.000000000"),
])
def test_quotients_keep_nine_places(spark, a, b, quotient):
    row = spark.createDataFrame([(D(a), D(b))], "a decimal(38,9), b decimal(38,9)")
    assert row.select(div(F.col("a"), F.col("b"))).first()[0] == D(quotient)


def test_balance_difference_keeps_the_ninth_place(spark):
    rows = [("i", dt.date(2025, 1, 1), D(0), D("1.000000001")), ("i", dt.date(2025, 2, 1), D("2.000000004"), D(0))]
    found = profiling.balance_continuity(spark.createDataFrame(
        rows, "id_instalacao string, dt_mes_referencia date, saldo_bop_kwh decimal(38,9), saldo_eop_kwh decimal(38,9)"))
    assert found.first()["diferenca"] == D("1.000000003")


def test_a_large_month_is_written_by_several_tasks_in_order(spark, scratch_dir):
    spec = TableSpec("t", [("month", DateType()), ("k", LongType())], keys=("k",), partition_by=("month",), cluster_by=("k",))
    rows = spark.range(400_000).select(F.lit(dt.date(2025, 1, 1)).alias("month"), F.xxhash64("id").alias("k")).repartition(8)
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k")
    try:
        stored = full_refresh(spark, rows, os.path.join(scratch_dir, "months"), spec)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    files = stored.withColumn("file", F.input_file_name()).groupBy("file").agg(F.collect_list("k").alias("k")).collect()
    assert len(files) > 1 and all(r["k"] == sorted(r["k"]) for r in files)
