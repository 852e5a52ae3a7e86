"""Latest-row deduplication against a brute-force evaluation on random rows."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from settlr.operators.dedup import AFTER, BEFORE, dedup_both, dedup_latest

ROW = st.tuples(
    st.sampled_from(["hot", "hot", "hot", "a", "b", None]),
    st.one_of(st.none(), st.integers(0, 3)),
    st.one_of(st.none(), st.sampled_from(["x", "y", "z"])),
    st.one_of(st.none(), st.integers(-5, 5)),
)


def _order(v):
    """Spark orders NULL before every value inside a struct comparison."""
    return (0,) if v is None else (1, v)


def brute_force(rows):
    best = {}
    for k, t, p, q in rows:
        key = (_order(t), _order(p), _order(q))
        if k not in best or key > best[k][0]:
            best[k] = (key, (k, t, p, q))
    return sorted((v for _, v in best.values()), key=lambda r: tuple(_order(x) for x in r))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=60))
def test_dedup_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k string, t int, p string, q int").repartition(3)
    got = sorted((tuple(r) for r in dedup_latest(df, ["k"], ["t"]).collect()), key=lambda r: tuple(_order(x) for x in r))
    assert got == brute_force(rows)


def test_two_states_from_one_shuffle(spark):
    """Both states equal those of separate deduplications, NULLs, repeated rows and keys of one load included."""
    rows = [("a", 1, "x"), ("a", 2, "y"), ("b", 1, None), ("b", 1, None), ("b", 1, "z"), ("c", 2, "w"), ("d", 1, "v"),
            ("d", 2, "v"), (None, 1, "n"), (None, 2, None), ("e", 1, None)]
    df = spark.createDataFrame(rows, "k string, load int, v string")
    first = F.col("load") == 1
    both = dedup_both(df, ["k"], ["load"], first)
    assert both.columns == ["k", "load", "v", BEFORE, AFTER]
    for flag, source in ((BEFORE, df.filter(first)), (AFTER, df)):
        found = both.filter(flag).drop(BEFORE, AFTER).collect()
        assert sorted(found, key=str) == sorted(dedup_latest(source, ["k"], ["load"]).collect(), key=str)
    assert both.filter("k = 'b'").count() == 1, "a row that is in both states comes once"
    assert both._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
