"""Clusters of vectors against plain rounds in Python integers."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from supportlens.llm import clusters as C

SCHEMA = "vec_id long, embedding array<double>, cluster string, label int"


def _plain(rows, dimensions, scale, many, rounds):
    kept = [
        (i, [math.floor(scale * x) for x in v]) for i, v in rows
        if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)
    ]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in order[:many]]
    away = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    for last in [False] * rounds + [True]:
        near = [min(range(len(centres)), key=lambda k: (away(v, centres[k]), k)) for _, v in kept]
        if last:
            break
        for k in set(near):
            own = [v for (_, v), n in zip(kept, near, strict=True) if n == k]
            centres[k] = [sum(c) // len(own) for c in zip(*own, strict=True)]
    out = [(i, k, away(v, centres[k])) for (i, v), k in zip(kept, near, strict=True)]
    inside = [sum(d for _, n, d in out if n == k) for k in range(len(centres))]
    sha = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return sorted((i, k, d, inside[k], sum(inside), sha[k]) for i, k, d in out)


@pytest.mark.parametrize(("many", "rounds"), [(16, 3), (5, 12), (900, 2)])
def test_clusters_equal_plain_rounds(spark, many, rounds):
    draw = np.random.default_rng(many)
    centres = draw.normal(size=(9, 6)) * 3
    values = [(centres[i % 9] + draw.normal(size=6)).tolist() for i in range(700)]
    values[5:40] = [values[4]] * 35  # equal vectors, which tie for every centroid
    rows = list(enumerate(values))
    rows += [(3, values[3]), (3, values[3]), (800, None), (801, []), (802, [1.0] * 5), (803, [None] + [1.0] * 5)]
    rows += [(804, [float("nan")] * 6), (805, [float("inf")] + [0.0] * 5), (806, [0.0] * 6)]
    df = spark.createDataFrame([(i, v, "own", 1) for i, v in rows], SCHEMA).repartition(4)
    got = sorted(map(tuple, C.clusters(df, 6, 64, many, rounds).collect()))
    assert got == _plain(rows, 6, 64, many, rounds)


def test_no_usable_vectors(spark):
    assert C.clusters(spark.createDataFrame([(1, None, "own", 1)], SCHEMA), 6).count() == 0


def test_bounds_shrink_by_less_than_the_move_but_never_too_little():
    draw = np.random.default_rng(4)
    spared = 0
    for _ in range(200):
        old = draw.normal(size=(5, 4)) * 10
        new = old + draw.normal(size=(5, 4)) * draw.choice([0, 0.1, 3])
        radius = np.abs(draw.normal(size=5)) * 4
        loose = C.loosening(old, new, radius)
        for a in range(5):
            inside = draw.normal(size=(300, 4))
            inside *= radius[a] * draw.random((300, 1)) / np.linalg.norm(inside, axis=1, keepdims=True)
            away = lambda to: np.linalg.norm((old[a] + inside)[:, None] - np.delete(to, a, 0), axis=2)
            assert ((away(old) - away(new)).max(axis=1) <= loose[a] + 1e-9).all()
            longest = np.linalg.norm(np.delete(new - old, a, 0), axis=1).max()
            assert loose[a] <= longest * (1 + 1e-5)
            spared += loose[a] < 0.9 * longest
    assert spared > 300
