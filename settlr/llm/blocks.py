"""Splits groups of any size into blocks of bounded weight that together hold every pair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_blocks(items: DataFrame, group: str, item: str, weight: str, limit: int, task_weight: int) -> DataFrame:
    """Deal the ``items`` of each ``group`` into blocks so that any two of them meet in a block.

    A group lighter than ``limit`` is one block.  A heavier one is cut into parts by
    a hash of ``item``, and every two parts make a block.  Adds ``part``, ``lo`` and
    ``hi`` (the parts in the block) and ``task``, which puts blocks of about
    ``task_weight`` together, so that small groups do not cost a call each.
    Two items of one part meet in several blocks; :func:`counts_here` tells which one counts.
    """
    sums = items.groupBy(group).agg(F.sum(weight).alias("__sum"), F.count("*").alias("__n")).where("__n > 1")
    sums = sums.withColumn("__parts", F.ceil(F.col("__sum") / limit))
    total = sums.agg(F.sum(F.col("__sum") * F.greatest(F.lit(1), F.col("__parts") - 1))).first()[0] or 0
    tasks = max(64, int(total) // task_weight + 1)
    others = F.when(F.col("__parts") == 1, F.array(F.col("part"))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("__parts").cast("int") - 1), F.col("part")))
    dealt = (items.join(sums, group)
             .withColumn("part", F.pmod(F.xxhash64(item), F.col("__parts")).cast("int"))
             .withColumn("__other", F.explode(others))
             .withColumn("lo", F.least("part", "__other")).withColumn("hi", F.greatest("part", "__other")))
    return dealt.withColumn("task", F.pmod(F.xxhash64(group, "lo", "hi"), F.lit(tasks)).cast("int")).drop(
        "__sum", "__n", "__parts", "__other")


def counts_here(part: int, lo: int, hi: int) -> bool:
    """Whether two items that are both in ``part`` are counted in block ``(lo, hi)``: true for one block."""
    return lo == 0 and (part == hi or (part == 0 and hi == 1))
