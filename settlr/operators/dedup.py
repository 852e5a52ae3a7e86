"""One row per key, latest load first.

Implemented as a grouped ``max`` over a struct whose first fields are the
ordering columns.  Unlike a ``row_number`` window, an aggregate is combined on
the map side, so a key that holds a large share of all rows is reduced to one
row per input partition before the shuffle; no task ever holds a whole hot key.
The remaining columns break ties, which gives a total, deterministic order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _packed(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> tuple[Column, list[str]]:
    """A struct that compares as ``order`` says, ties broken by all other columns; and the names it holds beside the keys."""
    leading = [(F.col(o) if isinstance(o, str) else o).alias(f"__o{i}") for i, o in enumerate(order)]
    rest = [c for c in df.columns if c not in keys]
    return F.struct(*leading, *[F.col(c) for c in rest]), rest


def dedup_latest(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
) -> DataFrame:
    """Keep, for each key, the row with the greatest ``order`` values.

    ``order`` is a list of column names (or named columns), compared in turn,
    greatest first; every other column is appended as a tie-break.  Output
    column order matches the input.
    """
    packed, rest = _packed(df, keys, order)
    best = df.groupBy(*keys).agg(F.max(packed).alias("__best"))
    return best.select(*[F.col(k) for k in keys], *[F.col(f"__best.{c}").alias(c) for c in rest]).select(*df.columns)


#: Flags that :func:`dedup_both` adds.
BEFORE, AFTER = "in_before", "in_after"


def dedup_both(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], before: Column) -> DataFrame:
    """Two states of a table from one shuffle: that of the rows with ``before``, and that of all rows.

    Each is deduplicated as by :func:`dedup_latest`.  ``in_before`` and ``in_after`` tell to
    which of them a row belongs; a row that is in both comes once.
    """
    packed, rest = _packed(df, keys, order)
    states = df.groupBy(*keys).agg(F.max(F.when(before, packed)).alias("__old"), F.max(packed).alias("__new"))

    def row(best: str, old: bool, new: bool) -> Column:
        return F.struct(F.col(best).alias("best"), F.lit(old).alias(BEFORE), F.lit(new).alias(AFTER))

    rows = (F.when(F.col("__old").isNull(), F.array(row("__new", False, True)))
            .when(F.col("__old") == F.col("__new"), F.array(row("__new", True, True)))
            .otherwise(F.array(row("__old", True, False), row("__new", False, True))))
    return states.select(*keys, F.explode(rows).alias("__row")).select(
        *[F.col(c) if c in keys else F.col(f"__row.best.{c}").alias(c) for c in df.columns],
        F.col(f"__row.{BEFORE}"), F.col(f"__row.{AFTER}"))
