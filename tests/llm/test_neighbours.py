"""Nearest neighbours against all distances."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from wikiroute.llm import neighbours
from wikiroute.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, rank string"


def all_distances(rows, every, k=10):
    good = {r[0]: np.float32(r[1]).astype(float) for r in rows if r[0] is not None and r[1] and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])}
    ids, points = np.array(list(good)), np.array(list(good.values()))
    out = {}
    for q in ids[ids % every == 0].tolist():
        distance = np.sqrt(np.square(points - good[q]).sum(1))
        order = [i for i in np.lexsort([ids, distance]) if ids[i] != q][:k]
        out[q] = [(int(ids[i]), distance[i]) for i in order]
    return out


@pytest.mark.parametrize("n,clustered", [(3000, False), (3000, True), (6, False)])
def test_equals_all_distances(spark, n, clustered):
    rng = np.random.default_rng(n)
    points = rng.normal(size=(n, 64))
    if clustered:
        points = rng.normal(size=(20, 64))[rng.integers(20, size=n)] * 5 + points * 0.1
        points[: n // 3] = points[0]
    rows = [(i, p.tolist(), None) for i, p in enumerate(points)]
    rows += [(100_000, None, None), (100_100, [0.0] * 64, None), (100_200, [float("nan")] * 64, None), (None, points[0].tolist(), None), rows[0]]
    found = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0).collect()
    expected = all_distances(rows, 50)
    got = {}
    for r in sorted(found, key=lambda r: (r.query, r.rank)):
        got.setdefault(r.query, []).append((r.id, r.distance))
        assert r.rank == len(got[r.query])
    assert set(got) == set(expected)
    for q, near in expected.items():
        assert [i for i, _ in got[q]] == [i for i, _ in near]
        assert np.allclose([d for _, d in got[q]], [d for _, d in near], rtol=1e-12)


def test_rows_shared_out_over_tasks(spark, monkeypatch):
    for name, value in (("SHARE", 300), ("BLOCK", 50), ("QUERY_BLOCK", 20)):
        monkeypatch.setattr(neighbours, name, value)
    rows = [(i, p.tolist(), None) for i, p in enumerate(np.random.default_rng(2).normal(size=(1500, 16)))]
    found = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 25 == 0).orderBy("query", "rank").collect()
    assert [(r.query, r.id) for r in found] == [(q, i) for q, near in sorted(all_distances(rows, 25).items()) for i, _ in near]


def test_empty_table(spark):
    assert nearest_neighbours(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
