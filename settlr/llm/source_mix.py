"""Mixes sources to target weights by cutting each, in random order, at its exact budget.

Documents get hash-random keys.  Within a source they are sorted by key, and
running totals of their sizes tell where the source's budget ends.  Running totals
are computed in two levels: over key ranges of a source, then inside each range.
Ranges number about the square root of the documents, so no source, however large,
is sorted or summed in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlr.llm.words import WORD
from settlr.sinks.tables import materialize


def targets(sources: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words to take from each row of ``sources(source, source_size)``: adds ``target``.

    Sources in code-point order, NULL last, take ``weights`` in turn and repeat them.
    Together they get ``share`` of all sizes.  No target exceeds ``most`` times its
    source's size; what is over goes to the others by weight.  Filling sources in
    the order of size per weight finds the level at which none is above its limit.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    table = sources.withColumn("__w", F.element_at(
        F.array(*map(F.lit, map(float, weights))), (rank % len(weights) + 1).cast("int")))
    table = table.withColumn("__cap", most * F.col("source_size"))
    whole = Window.partitionBy(F.lit(0))
    fill = Window.orderBy(F.col("__cap") / F.col("__w"), F.col("source").asc_nulls_last())
    table = (table.withColumn("__all", share * F.sum("source_size").over(whole))
             .withColumn("__left", F.col("__all") - F.sum("__cap").over(fill) + F.col("__cap"))
             .withColumn("__rest", F.sum("__w").over(whole) - F.sum("__w").over(fill) + F.col("__w"))
             .withColumn("__full", F.col("__cap") * F.col("__rest") <= F.col("__left") * F.col("__w")))
    level = F.max(F.when(~F.col("__full"), F.struct(-F.col("__cap") / F.col("__w"), F.col("__left") / F.col("__rest"))))
    return table.withColumn("__level", level.over(whole)["col2"]).withColumn(
        "target", F.when(F.col("__full"), F.col("__cap")).otherwise(F.col("__level") * F.col("__w"))).select(
        "source", "source_size", "target")


def mix(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
        row_key: Column | None = None) -> DataFrame:
    """How many words the mix takes from each row of ``documents(doc_id, text, source)``.

    Returns ``doc_id, size, source_size, target, taken`` and ``row_key``.  A budget
    larger than its source takes the source whole once or more, then cuts another
    pass.  The last document before the cut gives only the words that still fit.
    A NULL text has size 0; NULL is a source of its own; repeated rows count one by
    one; other columns are not read.  The order depends on the rows alone, so reruns
    agree.  An empty table gives an empty result.
    """
    key = F.xxhash64("doc_id", "text", "source") if row_key is None else row_key
    sized = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), "source", key.alias("row_key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sized = materialize(sized, "sizes")
    bits = max(1, (max(1, sized.count()).bit_length() + 1) // 2)
    sized = sized.withColumn("__range", F.shiftrightunsigned("row_key", 64 - bits))

    sources = materialize(targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most), "targets")
    before = Window.partitionBy("source").orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = sized.groupBy("source", "__range").agg(F.sum("size").alias("__sum"))
    ranges = materialize(ranges.withColumn("__start", F.coalesce(F.sum("__sum").over(before), F.lit(0))), "ranges")
    ranges = ranges.select(F.col("source").alias("__s"), F.col("__range").alias("__r"), "__start")
    inside = (Window.partitionBy("source", "__range").orderBy("row_key", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = sized.withColumn("__before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    placed = placed.join(ranges, F.col("source").eqNullSafe(F.col("__s")) & (F.col("__range") == F.col("__r")))
    sources = sources.withColumnRenamed("source", "__t")
    placed = placed.join(sources, F.col("source").eqNullSafe(F.col("__t")))
    passes = F.floor(F.try_divide(F.col("target"), F.col("source_size")))
    rest = F.round(F.col("target") - passes * F.col("source_size")).cast("long")
    cut = F.least(F.greatest(rest - F.col("__start") - F.col("__before"), F.lit(0)), F.col("size"))
    return placed.select("doc_id", "size", "source_size", "target",
                         F.coalesce(passes * F.col("size") + cut, F.lit(0)).cast("long").alias("taken"), "row_key")


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: every row of ``documents`` as often as it is taken, the last copy cut to its words.

    Keeps the columns of ``documents``; ``n_chars`` is set anew if there is one.
    Repeated equal rows share what they take evenly.
    """
    key = F.xxhash64("doc_id", "text", "source")
    taken = mix(documents, **options).groupBy("row_key").agg(
        F.floor(F.sum("taken") / F.count("*")).alias("__taken"), F.max("size").alias("__size")).where("__taken > 0")
    whole = F.struct(*(F.col(f"`{c}`") for c in documents.columns))
    copies = documents.select("text", key.alias("row_key"), whole.alias("row")).join(taken, "row_key").withColumn(
        "__copy", F.explode(F.sequence(F.lit(1), F.ceil(F.col("__taken") / F.col("__size")).cast("int"))))
    words = F.col("__taken") - (F.col("__copy") - 1) * F.col("__size")
    # What follows each word stands between the matches, so a cut text keeps its line breaks.
    found, between = F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.split("text", WORD, -1)
    first = lambda parts: F.slice(parts, F.lit(1), words.cast("int"))
    cut = F.array_join(F.zip_with(first(between), first(found), lambda a, b: F.concat(a, b)), "")
    text = F.when(words >= F.col("__size"), F.col("text")).otherwise(cut)
    new = {"text": text}
    if "n_chars" in documents.columns:
        new["n_chars"] = F.length(text).cast(documents.schema["n_chars"].dataType)
    return copies.select(*(new.get(c, F.col("row").getField(c)).alias(c) for c in documents.columns))
