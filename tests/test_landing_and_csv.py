"""Idempotent landing and CSV export round trips."""

from __future__ import annotations

import os

import pytest

from supportlens.sources.csv_export import land_csv_export, read_csv_export, write_csv_export
from supportlens.sources.landing import UncommittedTargetError, land, target_state

SCHEMA = "id string, text string, z string"
# made-up values that break naive CSV handling
TRICKY = [
    ("1", 'say "hi", ok', "x"),
    ("2", "line\nbreak\tand\u000bvt", "y"),
    ("3", "ends with backslash \\", "z"),
    ("4", "  padded  ", "w"),
    ("5", "", None),
    ("6", None, "v"),
    ("7", "Café 😀 &amp;", "u"),
]


def test_land_states(spark, scratch):
    df = spark.createDataFrame(TRICKY, SCHEMA)
    target = os.path.join(scratch, "landed")
    assert target_state(spark, target) == "missing"
    first = land(df, target)
    assert target_state(spark, target) == "committed"
    assert sorted(first.collect()) == sorted(df.collect())
    files = sorted(os.listdir(target))
    again = land(spark.createDataFrame([("x", "y", "z")], SCHEMA), target)
    assert sorted(again.collect()) == sorted(df.collect())
    assert sorted(os.listdir(target)) == files


def test_land_refuses_uncommitted_target_unless_overwrite(spark, scratch):
    df = spark.createDataFrame(TRICKY, SCHEMA)
    target = os.path.join(scratch, "stopped")
    os.makedirs(target)
    # a part file left by a write that stopped before its commit
    with open(os.path.join(target, "part-00000.parquet"), "wb") as f:
        f.write(b"partial")
    with pytest.raises(UncommittedTargetError):
        land(df, target)
    landed = land(df, target, overwrite=True)
    assert sorted(landed.collect()) == sorted(df.collect())


def test_land_restarts_after_a_write_stopped_before_commit(spark, scratch):
    df = spark.createDataFrame(TRICKY, SCHEMA)
    target = os.path.join(scratch, "interrupted")
    os.makedirs(os.path.join(target, "_temporary", "0"))
    # a task file of a write that stopped before its job commit
    with open(os.path.join(target, "_temporary", "0", "part-00000.parquet"), "wb") as f:
        f.write(b"partial")
    assert target_state(spark, target) == "empty"
    assert sorted(land(df, target).collect()) == sorted(df.collect())
    assert target_state(spark, target) == "committed"


def test_land_writes_empty_target(spark, scratch):
    df = spark.createDataFrame(TRICKY, SCHEMA)
    target = os.path.join(scratch, "empty")
    os.makedirs(target)
    assert target_state(spark, target) == "empty"
    assert land(df, target).count() == len(TRICKY)


def test_csv_reading_with_doubled_quotes(spark, scratch):
    path = os.path.join(scratch, "export.csv")
    with open(path, "w") as f:
        f.write('id,text,z\n1,"a\nb",x\n2,"say ""hi"", ok",y\n3,"",z\n4,"end\\",w\n5,last,v\n')
    rows = read_csv_export(spark, path).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [
        ("1", "a\nb", "x"),
        ("2", 'say "hi", ok', "y"),
        ("3", None, "z"),
        ("4", "end\\", "w"),
        ("5", "last", "v"),
    ]


def test_csv_round_trip(spark, scratch):
    df = spark.createDataFrame(TRICKY, SCHEMA)
    path = os.path.join(scratch, "csv")
    write_csv_export(df, path)
    landed, n = land_csv_export(spark, path, os.path.join(scratch, "landed"))
    assert n == len(TRICKY)
    want = sorted(tuple(None if v == "" else v for v in r) for r in TRICKY)
    assert sorted(tuple(r) for r in landed.collect()) == want


def test_landing_job_reruns_reuse_the_committed_copy(spark, small_dir):
    from supportlens.plans import jobs
    from supportlens.sources.tables import RAW_MESSAGES, table_path
    from supportlens.workspace import stable_path

    first = jobs.land_raw_export(spark, small_dir)
    target = stable_path(spark, "landed_raw_messages", spark.read.parquet(table_path(small_dir, RAW_MESSAGES)))
    files = sorted(os.listdir(target.replace("file:", "")))
    again = jobs.land_raw_export(spark, small_dir)
    assert sorted(os.listdir(target.replace("file:", ""))) == files
    assert again.count() == first.count() == spark.read.parquet(table_path(small_dir, RAW_MESSAGES)).count()


def test_a_changed_source_is_landed_anew(spark, scratch):
    from supportlens.plans import jobs

    path = os.path.join(scratch, "raw_messages.parquet")
    spark.range(10).selectExpr("cast(id as string) AS message_id").write.parquet(path)
    assert jobs.land_raw_export(spark, scratch).count() == 10
    spark.range(25).selectExpr("cast(id as string) AS message_id").write.mode("overwrite").parquet(path)
    assert jobs.land_raw_export(spark, scratch).count() == 25
