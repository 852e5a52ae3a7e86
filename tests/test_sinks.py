"""Table sinks: all-or-nothing replacement and the contract guard."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from settlr.operators.contract import TableSpec
from settlr.operators.dedup import dedup_latest
from settlr.sinks import tables
from settlr.sinks.tables import full_refresh, read_table

SPEC = TableSpec(name="t", columns=[("k", StringType()), ("v", LongType())], keys=("k",))


def test_full_refresh_replaces_and_failed_load_keeps_old_rows(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    full_refresh(spark, spark.createDataFrame([("a", 1), ("b", 2)], "k string, v bigint"), path, SPEC)
    full_refresh(spark, spark.createDataFrame([("c", 3)], "k string, v bigint"), path, SPEC)
    assert sorted(r["k"] for r in read_table(spark, path, SPEC).collect()) == ["c"]
    # A NULL key breaks the contract: the job fails and the table keeps its rows.
    bad = spark.createDataFrame([("d", 4), (None, 5)], "k string, v bigint")
    with pytest.raises(Exception):
        full_refresh(spark, bad, path, SPEC)
    assert sorted(r["k"] for r in read_table(spark, path, SPEC).collect()) == ["c"]


def test_a_stop_before_the_switch_leaves_the_version_before(spark, scratch_dir, monkeypatch):
    path = f"{scratch_dir}/t"
    publish = lambda rows: tables.append_once(spark, spark.createDataFrame(rows, "k string, v bigint"), path, SPEC, "v")
    stored = lambda: sorted((r["k"], r["v"]) for r in read_table(spark, path, SPEC).collect())
    publish([("a", 1)])

    def stop(*args):
        raise RuntimeError("stopped")

    for write in (lambda: publish([("b", 2)]),
                  lambda: full_refresh(spark, spark.createDataFrame([("c", 3)], "k string, v bigint"), path, SPEC)):
        with monkeypatch.context() as patch:
            patch.setattr(tables, "_switch", stop)
            with pytest.raises(RuntimeError):
                write()
        assert stored() == [("a", 1)]
    publish([("a", 9), ("b", 2)])
    assert stored() == [("a", 1), ("b", 2)]


def test_dedup_keeps_latest_and_breaks_ties_deterministically(spark):
    # One hot key holds most rows; the latest load wins, ties resolved on the other columns.
    rows = [("hot", t, f"x{t % 7}") for t in range(2000)] + [("cold", 1, "a"), ("cold", 1, "b"), ("cold", 0, "z")]
    df = spark.createDataFrame(rows, "k string, t bigint, payload string").repartition(8)
    got = {r["k"]: (r["t"], r["payload"]) for r in dedup_latest(df, ["k"], ["t"]).collect()}
    assert got == {"hot": (1999, "x4"), "cold": (1, "b")}
    again = {r["k"]: (r["t"], r["payload"]) for r in dedup_latest(df.repartition(3), ["k"], ["t"]).collect()}
    assert again == got


def test_required_guard_is_lazy_until_the_write(spark):
    from settlr.operators.contract import require

    df = require(spark.createDataFrame([("a",), (None,)], "k string"), ["k"], "t")
    assert df.columns == ["k"]
    with pytest.raises(Exception):
        df.collect()
    ok = require(spark.createDataFrame([("a",)], "k string"), ["k"], "t").filter(F.col("k") == "a")
    assert ok.count() == 1


def test_published_table_and_view_are_described(spark, scratch_dir):
    from settlr.sinks.catalog import described_columns, publish_table

    about = {"k": "the owner's key", "v": "value in cents"}
    for turn, rows in enumerate(([("a", 1), ("b", 2)], [("c", 3)], [])):
        df = spark.createDataFrame(rows, "k string, v bigint")
        publish_table(df, "published_example", "published_example_view", f"{scratch_dir}/{turn}", "An example's rows", about)
        assert [tuple(r) for r in spark.table("published_example_view").orderBy("k").collect()] == rows
        found = described_columns(spark, {"tabela": "published_example", "view": "published_example_view"}).collect()
        assert sorted(map(tuple, found)) == [
            (kind, k, name, type_, about[name], len(rows)) for kind in ("tabela", "view")
            for k, name, type_ in ((1, "k", "string"), (2, "v", "bigint"))]


def test_a_write_that_loses_a_row_replaces_nothing(spark, scratch_dir):
    from settlr.sinks.tables import read_member, replace_together

    path = f"{scratch_dir}/together"
    replace_together(spark, {"a": spark.range(3), "b": spark.range(0)}, path, {"a": 3, "b": 0})
    with pytest.raises(RuntimeError, match="2 rows of a"):
        replace_together(spark, {"a": spark.range(2), "b": spark.range(5)}, path, {"a": 3, "b": 5})
    assert (read_member(spark, path, "a").count(), read_member(spark, path, "b").count()) == (3, 0)
