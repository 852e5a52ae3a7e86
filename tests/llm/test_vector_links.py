"""Vector links against all pairs on small made-up vectors."""

from __future__ import annotations

import numpy as np

from settlr.llm import vector_links
from settlr.llm.components import connected_components


def test_links_and_components(spark):
    random = np.random.default_rng(1)
    centres = random.normal(size=(40, 24))
    vectors = [list(map(float, centres[k % 40] + 0.05 * random.normal(size=24))) for k in range(900)]
    vectors += [vectors[0], vectors[0], None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [float("inf")] * 24]
    found = vector_links.link_vectors(spark.createDataFrame(
        [(k, v, "clash") for k, v in enumerate(vectors)], "vec_id long, embedding array<double>, component string")).collect()
    x = np.array(vectors[:902])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.95
    links = {r["vec_id"]: r["n_links"] for r in found}
    assert all(links[k] <= near[k].sum() - 1 for k in range(902))
    assert sum(links.values()) >= 0.9 * (near.sum() - 902)
    assert all(links[k] == 0 for k in range(902, 908))
    assert {r["component_id"] for r in found if r["vec_id"] < 902} == set(range(40))


def test_components_of_a_chain_and_a_star(spark):
    chain = [(k, k + 1) for k in range(60)]
    star = [(100, k) for k in range(101, 300)]
    edges = spark.createDataFrame([*chain, *star, (5, 5), (None, 3), *chain[:5]], "src long, dst long")
    found = dict(map(tuple, connected_components(edges).collect()))
    assert found == {k: 0 for k in range(61)} | {k: 100 for k in range(100, 300)}
