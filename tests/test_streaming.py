"""Streams stopped and restarted from their checkpoints end with exactly the batch result."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from supportlens.operators import curation as C
from supportlens.operators import features as FE
from supportlens.operators import joins as J
from supportlens.operators import labeling as L
from supportlens.streaming import jobs as S

PARTS = 5


def _split(spark, tables_dir, name, folder):
    """Write a table as PARTS files in arrival order, the way an export lands piece by piece."""
    df = spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))
    chunk = F.pmod(F.xxhash64(*df.columns), F.lit(PARTS))
    paths = []
    for i in range(PARTS):
        p = os.path.join(folder, f"part{i}")
        df.where(chunk == i).coalesce(1).write.parquet(p)
        paths.append(p)
    return df, paths


def _arrive(paths, inbox, upto):
    """Hard-link the first `upto` parts into the folder the stream reads."""
    for i, p in enumerate(paths[:upto]):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                dst = os.path.join(inbox, f"p{i}-{f}")
                if not os.path.exists(dst):
                    os.link(os.path.join(p, f), dst)


def test_curation_stream_restarts_and_updates_flags(spark, small_dir, scratch):
    raw, parts = _split(spark, small_dir, "raw_messages", os.path.join(scratch, "parts"))
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    rows = S.StreamPaths(os.path.join(scratch, "rows"), os.path.join(scratch, "rows_ck"))
    authors = S.StreamPaths(os.path.join(scratch, "authors"), os.path.join(scratch, "authors_ck"))
    for upto in (2, 2, PARTS):
        _arrive(parts, inbox, upto)
        stream = S.read_stream(spark, inbox, raw.schema, files_per_trigger=1)
        S.run_all([S.append_to_files(S.curated_rows(stream), rows), S.update_groups(S.author_totals(stream), authors)])
    got = S.curated_view(spark, rows.sink, authors.sink)
    want = C.curate(raw)
    assert got.columns == want.columns
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)


def test_counting_stream_restarts_without_double_counting(spark, small_dir, scratch):
    raw, parts = _split(spark, small_dir, "raw_messages", os.path.join(scratch, "parts"))
    candidates = L.load_candidates(spark.read.parquet(os.path.join(small_dir, "category_terms.parquet")))
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    counts = S.StreamPaths(os.path.join(scratch, "counts"), os.path.join(scratch, "counts_ck"))
    for upto in (1, 3, 3, PARTS):
        _arrive(parts, inbox, upto)
        stream = S.read_stream(spark, inbox, raw.schema, files_per_trigger=2)
        S.run_all([S.update_groups(S.daily_category_counts(stream, candidates), counts)])
    got = S.latest_groups(spark, counts.sink, ["utc_date", "category"])
    labeled = L.classify(C.typed_inbound(raw), candidates)
    want = labeled.groupBy(F.to_date("created_at").alias("utc_date"), "category").agg(F.count(F.lit(1)).alias("n_messages"))
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)


def test_compacted_counts_equal_batch_counts(spark, small_dir, scratch):
    raw, parts = _split(spark, small_dir, "raw_messages", os.path.join(scratch, "parts"))
    candidates = L.load_candidates(spark.read.parquet(os.path.join(small_dir, "category_terms.parquet")))
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    counts = S.StreamPaths(os.path.join(scratch, "counts"), os.path.join(scratch, "counts_ck"))
    keys = ["utc_date", "category"]
    covered = []
    for upto in (2, 3, PARTS):
        _arrive(parts, inbox, upto)
        stream = S.read_stream(spark, inbox, raw.schema, files_per_trigger=1)
        S.run_all([S.update_groups(S.daily_category_counts(stream, candidates), counts)])
        before = sorted(S.latest_groups(spark, counts.sink, keys).collect(), key=repr)
        covered.append(S.compact_groups(spark, counts.sink, keys))
        assert sorted(S.latest_groups(spark, counts.sink, keys).collect(), key=repr) == before
    assert covered == sorted(covered) and covered[0] is not None
    labeled = L.classify(C.typed_inbound(raw), candidates)
    want = labeled.groupBy(F.to_date("created_at").alias("utc_date"), "category").agg(F.count(F.lit(1)).alias("n_messages"))
    assert sorted(S.latest_groups(spark, counts.sink, keys).collect(), key=repr) == sorted(want.collect(), key=repr)


def test_request_monitor_restarts_without_double_counting(spark, small_dir, scratch, monkeypatch):
    monkeypatch.setattr(J, "BROADCAST_ROW_LIMIT", 0)  # hot words are salted on the way
    monkeypatch.setattr(J, "MAX_HOT_KEYS", 20)
    requests, parts = _split(spark, small_dir, "predict_requests", os.path.join(scratch, "parts"))
    words = FE.term_counts(spark.read.parquet(os.path.join(small_dir, "labeled_texts.parquet")))
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    paths = S.StreamPaths(os.path.join(scratch, "hours"), os.path.join(scratch, "hours_ck"))
    for upto in (2, 2, PARTS):
        _arrive(parts, inbox, upto)
        stream = S.read_stream(spark, inbox, requests.schema, files_per_trigger=1)
        S.run_all([S.update_groups(S.hourly_requests(stream, words), paths)])
    got = S.latest_groups(spark, paths.sink, ["hour_start"])
    want = S.hourly_requests(requests, words)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert got.agg(F.sum("n_requests")).first()[0] == requests.count()
