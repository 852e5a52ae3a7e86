"""Near-duplicate vectors by cross-polytope hashing.

A vector is turned by fast Hadamard rotations with random signs; its hash is the axis
that it then lies nearest to.  Several rotations form one table's key.  Besides its own
bucket a vector probes the buckets of its next nearest axes.  Vectors that meet in a
bucket are compared exactly, so every link holds; tables and probes decide how many of
the true links are found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlr.llm.blocks import counts_here, pair_blocks
from settlr.llm.components import connected_components
from settlr.llm.ngram_join import components_of
from settlr.sinks.tables import materialize

#: Vectors in half a block, and in a task.
BLOCK, TASK = 1_000, 10_000
#: Vectors that a bucket should hold on average, apart from true copies.
BUCKET = 400


def hadamard(x: np.ndarray) -> np.ndarray:
    """The normalised Walsh-Hadamard transform of each row; the width is a power of two."""
    width, step = x.shape[1], 1
    while step < width:
        x = x.reshape(len(x), -1, 2, step)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(len(x), width)
        step *= 2
    return x / math.sqrt(width)


def axes_for(number: int, width: int) -> list[int]:
    """Axes of each rotation in a key, so that about :data:`BUCKET` of ``number`` vectors share one.

    All rotations but the last use every axis.
    """
    axes, cells = [], number / BUCKET
    while not axes or cells > 1:
        axes.append(min(width, max(4, 1 << max(0, math.ceil(math.log2(max(cells, 1))) - 1))))
        cells /= 2 * axes[-1]
    return axes


def bucket_codes(x: np.ndarray, tables: int, axes_of: list[int], probes: int, seed: int = 7) -> np.ndarray:
    """Bucket codes of unit vectors, ``tables * probes`` for each; a table's codes stand together."""
    width = max(4, 1 << (x.shape[1] - 1).bit_length())
    x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    random = np.random.default_rng(seed)
    codes = []
    for table in range(tables):
        key = np.full(len(x), table, dtype=np.int64)
        swaps, gaps = [], []
        for used in axes_of:
            turned = x
            for _ in range(3):
                turned = hadamard(turned * random.choice([-1.0, 1.0], width))
            turned = turned[:, :used]
            nearest = np.argsort(-np.abs(turned), axis=1)[:, :probes]
            values = np.take_along_axis(turned, nearest, axis=1)
            axes = nearest * 2 + (values < 0)
            key = key * (2 * width) + axes[:, 0]
            swaps = [s * (2 * width) for s in swaps] + [axes[:, k] - axes[:, 0] for k in range(1, probes)]
            gaps += [np.abs(values[:, 0]) - np.abs(values[:, k]) for k in range(1, probes)]
        codes.append(key)
        if probes > 1:  # change the axis that loses least
            best = np.argsort(np.stack(gaps, axis=1), axis=1)[:, :probes - 1]
            codes += list((key[:, None] + np.take_along_axis(np.stack(swaps, axis=1), best, axis=1)).T)
    return np.stack(codes, axis=1)


def counted_links(block: pd.DataFrame, least: float, probes: int) -> pd.DataFrame:
    """Links of the vectors of one block: for each, the vectors linked to it that no other block counts."""
    vectors, codes = np.stack(block["unit"].to_list()), np.stack(block["codes"].to_list())
    bucket, lo, hi = (int(block[c].iloc[0]) for c in ("bucket", "lo", "hi"))
    close = vectors @ vectors.T >= least
    np.fill_diagonal(close, False)
    label = components_of(close)
    a, b = np.nonzero(np.triu(close))
    part = block["part"].to_numpy()
    here = np.array([counts_here(p, lo, hi) for p in range(hi + 1)])
    keep = (part[a] != part[b]) | here[part[a]]
    a, b = a[keep], b[keep]
    shape = (-1, codes.shape[1] // probes, probes)
    links, copies = np.zeros(len(block), dtype=np.int64), block["copies"].to_numpy()
    for k in range(0, len(a), 20_000):
        x, y = a[k:k + 20_000], b[k:k + 20_000]
        left, right = codes[x].reshape(shape), codes[y].reshape(shape)
        met = (left[:, :, :, None] == right[:, :, None, :]).any(axis=3).reshape(len(x), -1)
        first = np.where(met, codes[x], np.iinfo(np.int64).max).min(axis=1) == bucket
        np.add.at(links, x[first], copies[y[first]])
        np.add.at(links, y[first], copies[x[first]])
    nodes = block["vec_id"].to_numpy()
    return pd.DataFrame({"vec_id": nodes, "n_links": links, "head": nodes[label]})


def link_vectors(embeddings: DataFrame, least: float = 0.95, tables: int = 6, probes: int = 3) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``embeddings(vec_id, embedding)``.

    Two vectors link if they meet in a bucket and their cosine, in double precision, is
    at least ``least``.  ``component_id`` is the smallest vec_id that links reach, and
    ``kept`` marks the row that carries it.  Vectors that are NULL, empty or zero, or hold NULL
    or a number that is not finite, link with nothing.  Equal vectors are compared once
    and counted as often as they occur.  Vectors of different length never link.  A row
    without vec_id links with nothing and has no component.  Other columns are not read.
    """
    vector = F.transform("embedding", lambda v: v.cast("double"))
    sound = (F.size("embedding") > 0) & F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < math.inf)) & \
        F.exists(vector, lambda v: v != 0)
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"),
                             F.when(F.coalesce(sound, F.lit(False)), vector).alias("vector"))
    same = rows.where("vec_id is not null and vector is not null").groupBy("vector").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    same = materialize(same, "vectors")
    number = max(1, same.count())

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pandas()
            for width, part in rows.groupby(rows["vector"].str.len()):
                x = np.stack(part["vector"].to_list())
                x = x / np.abs(x).max(axis=1, keepdims=True)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                axes = axes_for(number, max(4, 1 << (int(width) - 1).bit_length()))
                codes = bucket_codes(x, tables, axes, probes) * 64 + int(width) % 64
                yield pa.RecordBatch.from_pandas(pd.DataFrame(
                    {"vec_id": part["vec_id"], "copies": part["copies"], "unit": list(x), "codes": list(codes)}),
                    preserve_index=False)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        found = [counted_links(block, least, probes) for _, block in group.groupby(["bucket", "lo", "hi"], sort=False)]
        whole = pd.concat(found)
        return whole[(whole["n_links"] > 0) | (whole["vec_id"] != whole["head"])]

    hashed = materialize(same.mapInArrow(
        spread, "vec_id long, copies long, unit array<double>, codes array<long>"), "hashes")
    met = hashed.select("vec_id", F.explode(F.array_distinct("codes")).alias("bucket"), F.lit(1).alias("weight"))
    dealt = pair_blocks(met, "bucket", "vec_id", "weight", BLOCK, TASK)
    found = materialize(dealt.join(hashed, "vec_id").groupBy("task").applyInPandas(
        compare, "vec_id long, n_links long, head long"), "links")
    reached = connected_components(found.select(F.col("vec_id").alias("src"), F.col("head").alias("dst")))
    links = found.groupBy("vec_id").agg(F.sum("n_links").alias("__others"))
    heads = (same.join(links, "vec_id", "left")
             .join(reached, F.col("vec_id") == F.col("node"), "left")
             .select(F.col("vector").alias("__vector"), (F.coalesce("__others", F.lit(0)) + F.col("copies") - 1).alias("__n"),
                     F.coalesce("component", "vec_id").alias("__component")))
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("__component", "vec_id"))
    return rows.join(heads, F.col("vector") == F.col("__vector"), "left").select(
        "vec_id", F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("__n", F.lit(0))).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
