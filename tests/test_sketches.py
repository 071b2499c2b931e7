"""Approximate summaries against exact answers on skewed, made-up rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from supportlens.operators import sketches as K


def _skewed(spark, n=60_000, seed=3):
    rnd = random.Random(seed)
    # made-up authors: one writes a third of the rows, a few write 1-5%, a long tail of the rest
    heavy = {"hot": 1 / 3, "a": 0.05, "b": 0.02, "c": 0.0105, "d": 0.0095, "e": 0.008}
    rows = []
    for i in range(n):
        u = rnd.random()
        acc = 0.0
        for name, share in heavy.items():
            acc += share
            if u < acc:
                rows.append((name,))
                break
        else:
            rows.append((None if i % 97 == 0 else f"u{rnd.randrange(20_000)}",))
    return spark.createDataFrame(rows, "author_id string").repartition(8)


def test_heavy_hitters(spark):
    df = _skewed(spark)
    n = df.count()
    exact = {r.author_id: r.n for r in df.where(F.col("author_id").isNotNull()).groupBy("author_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.author_id: r.approx_rows for r in K.heavy_hitters(df, "author_id", share=0.01).collect()}
    must = {a for a, c in exact.items() if c >= 0.01 * n}
    assert must <= set(got)
    assert all(exact[a] >= 0.01 * n - 7e-4 * n for a in got)
    assert all(abs(exact[a] - est) <= 7e-4 * n for a, est in got.items())


def test_quantiles_within_rank_error(spark):
    df = _skewed(spark).where(F.col("author_id").isNotNull()).groupBy("author_id").agg(F.count(F.lit(1)).alias("n"))
    counts = sorted(r.n for r in df.collect())
    got = {r.q: r.value for r in K.approx_quantiles(df, "n", (0.5, 0.9, 0.99, 1.0)).collect()}
    big_n = len(counts)
    assert got[1.0] == counts[-1]
    for q in (0.5, 0.9, 0.99):
        ranks = [i + 1 for i, c in enumerate(counts) if c == got[q]]
        assert any(abs(r - q * big_n) <= 0.01 * big_n for r in ranks)
    assert got[0.5] <= got[0.9] <= got[0.99] <= got[1.0]


def test_approx_distinct(spark):
    df = _skewed(spark)
    exact = df.where(F.col("author_id").isNotNull()).select("author_id").distinct().count()
    est = K.approx_distinct(df, "author_id").first()[0]
    assert abs(est - exact) <= 0.05 * exact
    doubled = K.approx_distinct(df.unionAll(df).orderBy(F.rand(1)), "author_id").first()[0]
    assert doubled == est
