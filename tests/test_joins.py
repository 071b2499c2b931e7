"""Per-key joins with hot keys: every path gives the rows of a plain join, from one read of the rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from supportlens.operators import joins as J
from supportlens.plans import curation


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_join_equals_a_plain_one(spark, how, null_safe):
    # made-up rows: one key has a third of them, a third have none, and some match nothing
    rows = spark.range(900).select(
        F.col("id"), F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 3 == 1, F.concat(F.lit("k"), F.col("id") % 50)).alias("key")
    )
    per_key = rows.where("key IS NULL OR key <> 'k7'").groupBy("key").agg(F.count("*").alias("n"), F.max("id").alias("top"))
    got = J.attach_by_key(rows, per_key, "key", how, null_safe, weight="n", broadcast_rows=0, max_hot=20)
    right = per_key.withColumnRenamed("key", "other")
    same = F.col("key").eqNullSafe(F.col("other")) if null_safe else F.col("key") == F.col("other")
    want = rows.join(right, same, how).drop("other")
    assert got.columns == want.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_curation_reads_the_export_once_beside_its_totals(spark, small_dir, monkeypatch):
    monkeypatch.setattr(J, "BROADCAST_ROW_LIMIT", 0)
    plan = curation.curate_messages(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("reply_ids") and sum("Relation" in line and "reply_ids" in line for line in plan.splitlines()) == 1
