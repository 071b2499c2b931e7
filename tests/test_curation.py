"""Brand rule, curation and time ordering on hand-built rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from supportlens.operators import curation as C

RAW_SCHEMA = "message_id string, author_id string, inbound string, created_at string, text string"


def _brand_rows():
    """Made-up authors on both sides of the rule: more than 5 rows in total and one outbound."""
    plan = [
        ("big_mixed", 1, 6, 0),
        ("one_reply", 5, 1, 0),
        ("at_limit", 1, 4, 0),
        ("only_in", 7, 0, 0),
        ("only_out", 0, 6, 0),
        ("bad_flags", 1, 1, 4),
        (None, 1, 6, 0),
    ]
    rows, n = [], 0
    for author, n_true, n_false, n_bad in plan:
        for flag, count in (("True", n_true), ("False", n_false), ("maybe", n_bad)):
            for _ in range(count):
                n += 1
                rows.append((str(n), author, flag, "Tue Oct 31 22:10:47 +0000 2017", f"Msg {n} http://x"))
    return rows


def test_brand_rule(spark):
    raw = spark.createDataFrame(_brand_rows(), RAW_SCHEMA)
    assert raw.count() == 44
    curated = C.curate(raw)
    rows = curated.collect()
    assert len(rows) == 16
    flagged = {r.author_id for r in rows if r.is_brand}
    assert flagged == {"big_mixed", "one_reply", "bad_flags"}
    assert sum(r.is_brand for r in rows) == 7
    assert "only_out" not in {r.author_id for r in rows}
    assert curated.columns == ["author_id", "message_id", "inbound", "created_at", "clean_text", "is_brand"]


def test_detect_brands_includes_qualifying_null_author(spark):
    raw = spark.createDataFrame(_brand_rows(), RAW_SCHEMA)
    got = {r.author_id: (r.message_count, r.outbound_count) for r in C.brand_authors(raw).collect()}
    assert got == {"big_mixed": (7, 6), "one_reply": (6, 1), "only_out": (6, 6), "bad_flags": (6, 1), None: (7, 6)}


def test_brand_candidates_equal_window_definition(spark):
    raw = spark.createDataFrame(_brand_rows(), RAW_SCHEMA)
    got = sorted(C.brand_candidate_rows(raw).select("message_id").collect())
    from pyspark.sql import Window

    counted = raw.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("author_id")))
    want = sorted(counted.where((F.col("inbound") == "False") & (F.col("n") > 5)).select("message_id").collect())
    assert got == want


def test_author_counts_keep_every_row_and_group_nulls(spark):
    raw = spark.createDataFrame(_brand_rows(), RAW_SCHEMA)
    got = C.with_author_counts(raw).collect()
    assert len(got) == 44
    assert {r.author_message_count for r in got if r.author_id is None} == {7}


def test_number_rows_matches_a_sorted_list(spark):
    rnd = random.Random(7)
    # made-up rows: repeated times, ids of different lengths, ids that are not numbers
    data = [
        (rnd.choice([None, 1, 2, 3]), rnd.choice(["9", "10", "100", "x1", "007"]), rnd.choice([None, "a", "b"]))
        for _ in range(500)
    ]
    df = spark.createDataFrame(data, "t int, message_id string, clean_text string").repartition(7)
    order = [F.col("t").asc_nulls_first(), *C.T.message_id_order("message_id"), F.col("clean_text").asc_nulls_first()]
    got = [(r.seq_no, r.t, r.message_id, r.clean_text) for r in C.number_rows(df, order).orderBy("seq_no").collect()]
    assert [g[0] for g in got] == list(range(1, 501))

    def key(row):
        t, mid, text = row
        numeric = mid.isdigit()
        return (t is not None, t or 0, 0 if numeric else 1, int(mid) if numeric else 0, mid, text is not None, text or "")

    assert [g[1:] for g in got] == sorted(data, key=key)


def test_earliest_takes_first_n(spark):
    df = spark.createDataFrame([(i % 13, str(i), None) for i in range(200)], "t int, message_id string, clean_text string")
    order = [F.col("t").asc_nulls_first(), *C.T.message_id_order("message_id"), F.col("clean_text").asc_nulls_first()]
    got = C.earliest(df, 10, order).collect()
    assert [r.rank_no for r in got] == list(range(1, 11))
    assert [r.message_id for r in got] == ["0", "13", "26", "39", "52", "65", "78", "91", "104", "117"]


def test_curation_without_broadcast_splits_hot_authors(spark, odd_dir, monkeypatch):
    """With per-author tables too big to broadcast, hot authors are split out and results stay whole."""
    from compare import assert_same_rows
    from supportlens.operators import joins as J
    from supportlens.plans import curation

    monkeypatch.setattr(J, "BROADCAST_ROW_LIMIT", 0)
    monkeypatch.setattr(J, "MAX_HOT_KEYS", 20)
    for job in (curation.curate_messages, curation.author_message_counts, curation.brand_candidate_rows):
        assert_same_rows(job(spark, odd_dir), odd_dir, getattr(curation, job.__name__.upper() + "_SQL"))
