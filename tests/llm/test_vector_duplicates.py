"""Near-duplicate vectors against the cosines of all pairs, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from murmur.llm import vector_duplicates
from murmur.llm.vector_duplicates import STEPS, near_duplicate_vectors, nearest_lattice_points, spanning_links


def test_lattice_points_are_the_nearest():
    x = np.random.default_rng(1).normal(size=(500, 8)) * 3
    points = nearest_lattice_points(x)
    assert (((x - points) ** 2).sum(1) <= 1 + 1e-9).all()  # no point of space is farther from the lattice
    others = ((x[:, None] - points[:, None] - STEPS) ** 2).sum(2).min(1)
    assert (((x - points) ** 2).sum(1) <= others + 1e-9).all()
    assert len(np.unique(STEPS, axis=0)) == 240


def test_spanning_links_keep_components():
    rng = np.random.default_rng(2)
    a, b = rng.integers(0, 300, (2, 400))
    kept = spanning_links(a, b)

    def groups(a, b):
        root = list(range(300))
        for _ in range(300):
            for x, y in zip(a.tolist(), b.tolist(), strict=True):
                root[x] = root[y] = min(root[x], root[y])
        return root

    assert groups(a, b) == groups(a[kept], b[kept])
    assert len(kept) == 300 - len(set(groups(a, b)))


@pytest.mark.parametrize("block_rows", [1024, 16])
def test_links_equal_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(vector_duplicates, "BLOCK_ROWS", block_rows)
    rng, rows = np.random.default_rng(4), []
    for group in range(60):
        centre = rng.normal(size=32)
        for _ in range(rng.choice([1, 2, 5]) if group else 90):
            noise = rng.normal(size=32) * np.linalg.norm(centre) / np.sqrt(32)
            rows.append(((centre + noise * rng.uniform(0, 0.3)) * 10.0 ** rng.integers(-3, 4), group % 3))
        rows.append((rows[-1][0], rows[-1][1]))
        rows.append((rows[-1][0] * 2, 7))
    vectors = [v.tolist() for v, _ in rows]
    labels = [None if k % 40 == 39 else label for k, (_, label) in enumerate(rows)]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] + [1.0] * 31, [float("inf")] * 32, [1e300] * 32, [1e-300] * 32, [1.0] * 5]
    ids = list(range(1000, 1000 + len(vectors))) + list(range(len(odd)))
    table = list(zip(ids, vectors + odd, labels + [0] * len(odd), ["x"] * len(ids), strict=True))
    unit = np.array([np.array(v) / np.linalg.norm(v) for v in vectors] + [[32**-0.5] * 32] * 2)
    known = [*range(len(vectors)), len(vectors) + 6, len(vectors) + 7]
    label = np.array([-k - 1 if table[r][2] is None else table[r][2] for k, r in enumerate(known)])
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(near, True)
    component = np.array([ids[r] for r in known])
    for _ in range(len(known)):
        component = np.where(near, component, 10**9).min(1)
    wanted = {i: (0, i, True) for i in ids}
    wanted |= {ids[r]: (int(near[k].sum()) - 1, int(component[k]), int(component[k]) == ids[r]) for k, r in enumerate(known)}
    got = near_duplicate_vectors(spark.createDataFrame(table, "vec_id long, embedding array<double>, label int, node string"), tables=40)
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got.collect()} == wanted


def test_few_links_are_missed_by_default(spark):
    rng = np.random.default_rng(5)
    a, c = rng.normal(size=(2, 1500, 64))
    a /= np.linalg.norm(a, axis=1)[:, None]
    c -= (a * c).sum(1)[:, None] * a
    b = 0.931 * a + (1 - 0.931**2) ** 0.5 * c / np.linalg.norm(c, axis=1)[:, None]
    rows = [(k, v.tolist(), "one") for k, v in enumerate(np.concatenate((a, b)))]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string"))
    assert got.where("n_links > 0").count() >= 0.985 * len(rows)


def test_no_vectors(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
