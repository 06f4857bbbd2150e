"""Links and components of vectors against all pairs, and the curve behind the nearest-neighbour search."""

import numpy as np

from wikiroute.llm.curves import hilbert_keys
from wikiroute.llm.embeddings import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, node string"


def all_pairs(rows, least=0.98):
    links, label = {r[0]: 0 for r in rows}, {r[0]: r[0] for r in rows}
    good = [r for r in rows if r[1] and r[2] is not None and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]
    unit = np.array([np.float32(r[1]).astype(float) for r in good])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = (unit @ unit.T >= least) & np.equal.outer([r[2] for r in good], [r[2] for r in good])
    np.fill_diagonal(near, True)
    ids = np.array([r[0] for r in good])
    lowest = ids.copy()
    while True:
        new = np.where(near, lowest, lowest.max()).min(1)
        if (new == lowest).all():
            break
        lowest = new
    links.update(zip(ids.tolist(), (near.sum(1) - 1).tolist()))
    label.update(zip(ids.tolist(), lowest.tolist()))
    return {k: (links[k], label[k]) for k in links}


def made_up_vectors(n, dims=64):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(n // 10, dims))
    rows = [(7 * i, (base[rng.integers(len(base))] + rng.choice([0, 0.01, 0.12, 0.15]) * rng.normal(size=dims)).astype(np.float32).tolist(), int(rng.integers(3)), None) for i in range(n)]
    odd = [None, [0.0] * dims, [None] * dims, [float("nan")] * dims, [float("inf")] * dims]
    return rows + [(10**6 + i, v, 1, None) for i, v in enumerate(odd)] + [(10**6 + 9, rows[0][1], None, None)]


def test_equals_all_pairs(spark):
    rows = made_up_vectors(3000)
    found = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = all_pairs(rows)
    assert len(found) == len(rows) and sum(n for n, _ in expected.values()) > 5000
    assert {r.id: (r.n_links, r.component) for r in found} == expected


def test_doubles_and_repeated_rows(spark):
    rng = np.random.default_rng(3)
    a, b = rng.normal(size=(2, 8))
    a, b = a / np.linalg.norm(a), b - (a @ b) / (a @ a) * a
    # Two vectors at the least cosine, but for a difference too small for single precision.
    beside = [0.98 * (1 + side * 1e-10) * a + np.sqrt(1 - 0.98**2) * b / np.linalg.norm(b) for side in (1, -1)]
    rows = [(1, a.tolist(), 1), (1, a.tolist(), 1), (2, beside[0].tolist(), 1), (3, beside[1].tolist(), 2), (4, a.tolist(), 2)]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted((r.id, r.n_links, r.component) for r in found) == [(1, 2, 1), (1, 2, 1), (2, 2, 1), (3, 0, 3), (4, 0, 4)]


def test_large_bucket_and_empty_table(spark):
    rng = np.random.default_rng(1)
    rows = [(i, (np.eye(16)[0] + 0.001 * rng.normal(size=16)).tolist(), 1, None) for i in range(5000)]
    found = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.n_links, r.component) for r in found} == {(4999, 0)}
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_hilbert_curve_visits_neighbours():
    for dims, bits in ((2, 5), (3, 3), (4, 2)):
        points = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims), -1).reshape(-1, dims)
        keys = hilbert_keys(points, bits)
        assert sorted(keys) == list(range(len(points)))
        assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(1) == 1).all()
