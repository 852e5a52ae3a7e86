"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The count is taken, not estimated, so the bound is proven.  A larger side
    is returned unchanged and joins by shuffling on the equality keys, where
    adaptive execution can still split skewed keys.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


#: So many keys are sent to every task rather than shuffling the rows that they select.
KEYS_BROADCAST_MAX_ROWS = 1_000_000


def rows_of(df: DataFrame, chosen: DataFrame, keys: Sequence[str], how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose ``keys`` occur in ``chosen``; with ``left_anti``, the others."""
    keyed = bounded_broadcast(chosen.select(*keys).distinct(), KEYS_BROADCAST_MAX_ROWS)
    return df.join(keyed, [*keys], how).select(*df.columns)
