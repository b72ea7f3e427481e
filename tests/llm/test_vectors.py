"""The vector join against all pairs, on small tables that the test makes up."""

from __future__ import annotations

import numpy as np

from marketframe.llm import vectors


def test_near_vectors_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 20)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 16))
    made = [(i, (centres[i % 6] + rng.normal(scale=0.12, size=16)).tolist(), i % 2) for i in range(150)]
    made += [(200 + i, made[0][1], 0) for i in range(5)]
    odd = [(300, None, 0), (301, made[0][1], None), (302, [0.0] * 16, 0), (303, [float("nan")] * 16, 0), (304, [None] * 16, 0), (305, [1.0], 0)]
    table = spark.createDataFrame([(*r, "x") for r in made + odd], "vec_id long, embedding array<float>, label int, node string").repartition(4)
    found = {r.vec_id: r for r in vectors.near_vectors(table).collect()}
    assert len(found) == len(made) + len(odd)

    unit = np.array([np.array(v, dtype=np.float32).astype(float) for _, v, _ in made])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in made])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    root = np.array([r[0] for r in made])
    for _ in made:
        root = np.minimum(root, np.where(near, root, 10**6).min(axis=1))
    assert 0 < near.sum() < near.size / 4
    assert [found[r[0]].n_links for r in made] == near.sum(axis=1).tolist()
    assert [found[r[0]].component_id for r in made] == root.tolist()
    assert all(found[r[0]].n_links == 0 and found[r[0]].component_id == r[0] and found[r[0]].kept for r in odd)
    assert vectors.near_vectors(table.limit(0)).count() == 0
