"""Whitened vectors against a direct computation on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from settlr.llm import whitening


def test_whitened_components(spark):
    random = np.random.default_rng(2)
    mix = random.normal(size=(20, 20))
    vectors = [list(map(float, v)) for v in random.normal(size=(400, 20)) @ mix]
    vectors += [vectors[0]] * 300 + [None, [], [None] * 20, [float("nan")] * 20, [float("inf")] * 20, [1e30] * 20]
    frame = spark.createDataFrame([(k, v, "clash") for k, v in enumerate(vectors)], "vec_id long, embedding array<double>, n string")
    found = whitening.whiten(frame.repartition(5)).toPandas()
    x = np.floor(64 * np.array(vectors[:700])).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1][:16], axes[:, ::-1][:, :16]
    whitened = (x - fit.mean(axis=0)) @ axes / np.sqrt(values)
    rows = found.pivot(index="vec_id", columns="component", values="whitened")
    assert list(rows.index) == list(range(700)) and list(rows.columns) == list(range(1, 17))
    assert np.allclose(np.abs(rows), np.abs(whitened), atol=1e-6)
    assert np.allclose(found["explained"][:16], values / np.trace(np.cov(fit.T, bias=True)))
    assert set(found["n"]) == {400} and found["identity_error"].nunique() == 1 and found["identity_error"][0] < 1e-8
    exact = ((400 * x.astype(object) - fit.sum(axis=0)) ** 2).sum(axis=1)
    assert all(int(d) == exact[k] for k, d in zip(found["vec_id"], found["deviation"], strict=True))


def test_large_entries_keep_exact_sums():
    values = np.array([[2**41 - 1, -(2**41)], [-(2**40) - 3, 5]])
    assert whitening.squares(values) == [sum(int(v) ** 2 for v in column) for column in values.T]


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (None, [3.0])]])
def test_vectors_without_variance(spark, rows):
    assert whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).count() == 0


def test_each_length_has_its_own_fit(spark):
    rows = [(k, [float(k % 3), float(k)][: 1 + k % 2]) for k in range(12)]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {(r["vec_id"] % 2, r["n"]) for r in found} == {(0, 3), (1, 6)}
