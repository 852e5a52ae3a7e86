"""Table contracts: column order and types, and required (NOT NULL) columns.

Parquet reads every column as nullable, so required columns are checked here.
``require`` is lazy: it plants a ``raise_error`` guard in the plan, so the job
that writes the table fails, before any file is committed, when a required
value is NULL.  ``violations`` counts NULLs per required column in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


class ContractViolation(RuntimeError):
    """A load was refused because the rows break the table contract."""


@dataclass(frozen=True)
class TableSpec:
    """Schema, grain and layout of one stored table."""

    name: str
    columns: Sequence[tuple[str, DataType]]
    keys: Sequence[str]
    required: Sequence[str] = ()
    nullable_keys: bool = False
    partition_by: Sequence[str] = ()
    cluster_by: Sequence[str] = ()
    partition_exprs: dict = field(default_factory=dict)
    comments: dict[str, str] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.columns]

    @property
    def not_null(self) -> list[str]:
        return list(dict.fromkeys([*(() if self.nullable_keys else self.keys), *self.required]))


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the spec's columns in order, cast to their declared types."""
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in spec.columns])


def require(df: DataFrame, columns: Sequence[str], table: str) -> DataFrame:
    """Fail the job reading this plan when any of ``columns`` is NULL."""
    if not columns:
        return df
    any_null = F.lit(False)
    for c in columns:
        any_null = any_null | F.col(c).isNull()
    message = F.lit(f"{table}: NULL in a required column ({', '.join(columns)})")
    return df.filter(F.when(any_null, F.raise_error(message)).otherwise(F.lit(True)))


def enforce_contract(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Conform to the spec and guard its required columns."""
    return require(conform(df, spec), spec.not_null, spec.name)


def violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """NULL count per required column, one aggregate over the table."""
    cols = spec.not_null
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    return counts.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, qtd_nulos)")


def assert_valid(df: DataFrame, spec: TableSpec) -> None:
    """Raise :class:`ContractViolation` when a required column holds a NULL."""
    bad = [r["column_name"] for r in violations(df, spec).filter("qtd_nulos > 0").collect()]
    if bad:
        raise ContractViolation(f"{spec.name}: NULL in required column(s) {bad}")
