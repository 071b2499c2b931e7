"""Text rules on hand-built values: cleaning, link and character stripping, flags and times."""

from __future__ import annotations

import datetime
import string

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from supportlens.functions import text as T

# made-up message texts with links, mentions, emoji, accents and control characters
CLEANING = [
    ("@Acme_Help My order #42 is LATE!!! https://t.co/x1", "@acmehelp my order 42 is late "),
    ("HTTP://X.CO/a", ""),
    ("xhttpd ok", "x ok"),
    ("www.a.com", "wwwacom"),
    ("h.t.t.p.s x", "https x"),
    ("Café &amp; don't", "caf amp dont"),
    ("a\nb\tc", "a\nb\tc"),
    ("😀 😀", " "),
    ("a http://x b", "a b"),
    ("see http://x\u000bnext", "see \u000bnext"),
    ("trailing \\", "trailing "),
    ("", ""),
    (None, None),
]


def _column(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_clean_text_cases(spark):
    got = _column(spark, [v for v, _ in CLEANING], T.clean_text)
    assert got == [w for _, w in CLEANING]


def test_strip_links_keeps_case_and_a_bare_http(spark):
    values = ["see http now", "HTTP://X.CO keep", "xhttpd ok", "a http://x y b", None]
    assert _column(spark, values, T.strip_links) == ["see http now", "HTTP://X.CO keep", "x ok", "a  b", None]


def test_strip_special_keeps_case(spark):
    values = ["Café don't", "A_B #c @D", "tab\there\u000b", None]
    assert _column(spark, values, T.strip_special_characters) == ["Caf dont", "AB c @D", "tab\there\u000b", None]


def test_flags(spark):
    values = ["True", " t ", "yes", "Y", "1", "FALSE", "f", "no", "n", "0", "maybe", "2", "", None, "\ttrue\n"]
    want = [True] * 5 + [False] * 5 + [None] * 4 + [True]
    assert _column(spark, values, T.parse_flag) == want


def test_times(spark):
    values = [
        "Tue Oct 31 22:10:47 +0000 2017",
        "Tue Oct 31 22:10:47 -0500 2017",
        "Wed Nov 1 02:10:47 +0000 2017",
        "Thu Feb 30 10:00:00 +0000 2017",
        "junk",
        "Mon Oct 31 22:10:47 +0000 2017",
        "Tuesday October 31 22:10:47 +0000 2017",
        "Tue Oct 31 22:10:47 +0000 2017 x",
        "2017-10-31T22:10:47Z",
        "",
        None,
    ]
    want = [
        datetime.datetime(2017, 10, 31, 22, 10, 47),
        datetime.datetime(2017, 11, 1, 3, 10, 47),
        datetime.datetime(2017, 11, 1, 2, 10, 47),
        None,
        None,
        datetime.datetime(2017, 10, 31, 22, 10, 47),
        None,
        None,
        None,
        None,
        None,
    ]
    assert _column(spark, values, T.parse_time) == want


def test_time_offsets_name_one_instant(spark):
    values = ["Sat Feb 28 20:43:31 -0500 2026", "Sun Mar 01 01:43:31 +0000 2026", "Sun Mar 01 03:43:31 +0200 2026"]
    assert len(set(_column(spark, values, T.parse_time))) == 1


def test_freely_written_times(spark):
    # made-up time texts, one for each clause of the rule
    cases = {
        "Tue Oct 31 22:10:47 +0000 2017": datetime.datetime(2017, 10, 31, 22, 10, 47),
        "Tuesday October 31 22:10:47 +0000 2017": datetime.datetime(2017, 10, 31, 22, 10, 47),
        "TUE october 31 22:10:47 -0500 2017": datetime.datetime(2017, 11, 1, 3, 10, 47),
        "Tue Oct 31 22:10:47 +0000 2017 (edited)": datetime.datetime(2017, 10, 31, 22, 10, 47),
        "Tue Oct 31 22:10:47 +0000 2017x": datetime.datetime(2017, 10, 31, 22, 10, 47),
        "Wed Nov 1 02:10:47 +0000 2017": datetime.datetime(2017, 11, 1, 2, 10, 47),
        "Mon Oct 31 22:10:47 +0000 2017": None,
        "Thu Feb 30 10:00:00 +0000 2017": None,
        "Tue Oct 31 22:10:47 +0000 20171": None,
        " Tue Oct 31 22:10:47 +0000 2017": None,
        "Tues Oct 31 22:10:47 +0000 2017": None,
        "2017-10-31T22:10:47Z": None,
        "": None,
        None: None,
    }
    assert _column(spark, list(cases), T.parse_written_time) == list(cases.values())


def test_tokens(spark):
    values = ["  a  b\tc\n", "", None, "one"]
    assert _column(spark, values, T.tokens) == [["a", "b", "c"], [], [], ["one"]]


_ALLOWED = set(string.ascii_letters + string.digits + "@ \t\n\x0b\x0c\r")


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(max_size=40), min_size=1, max_size=30))
def test_cleaning_laws(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    kept = T.strip_special_characters("v")
    rows = df.select(T.clean_text("v"), kept, T.strip_special_characters(kept)).collect()
    for raw, (c, k, k2) in zip(texts, rows):
        assert set(c) <= _ALLOWED and c == c.lower()
        assert len(c) <= len(raw)
        assert k == k2


def test_utc_days_do_not_depend_on_the_session_zone(spark, small_dir):
    from compare import assert_same_rows
    from supportlens.plans import labeling

    values = ["Tue Mar 03 23:30:00 +0000 2026", "Wed Mar 04 00:30:00 +0000 2026", "Tue Mar 03 20:00:00 -0500 2026"]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        days = _column(spark, values, lambda c: T.utc_date(T.parse_time(c)))
        assert days == [datetime.date(2026, 3, 3), datetime.date(2026, 3, 4), datetime.date(2026, 3, 4)]
        counts = labeling.daily_category_counts(spark, small_dir)
        assert_same_rows(counts, small_dir, labeling.DAILY_CATEGORY_COUNTS_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_times_and_ids_at_the_edges(spark):
    rows = [
        ("Tue Mar 03 22:10:47 +0000 2026", 0),
        ("Tue Mar 03 22:10:47 +0000 2026\n", None),
        ("Wed Mar 04 18:10:47 +2000 2026", 0),
        ("Tue Mar 03 17:10:47 -0500 2026", 0),
    ]
    df = spark.createDataFrame(rows, "t string, off int")
    got = [r[0] for r in df.select(F.unix_timestamp(T.parse_time("t"))).collect()]
    assert got == [1772575847 if off == 0 else None for _, off in rows]
    ids = ["9" * 40, "x", "0012", "7", "1" + "0" * 40, None]
    df = spark.createDataFrame([(i,) for i in ids], "i string")
    assert [r.i for r in df.orderBy(*T.message_id_order("i")).collect()] == ["7", "0012", "9" * 40, "1" + "0" * 40, None, "x"]


def test_requests_with_trailing_text_and_repeated_keys(spark):
    from supportlens.functions.requests import parse_request

    cases = {
        '{"text": "a"} x': None, '{"text":"a"}}': None, '{"text":"a"},{"text":"b"}': None, '{"text":"a"}': "a",
        '{"x":1,"x":2,"text":"a"}': "a", ' {"text":""} ': "", '[{"text":"a"}]': None, '{"text":3}': None,
        "{'text':'a'}": None, '{"text":"a","x":NaN}': None, '{"x":-Infinity,"text":"a"}': None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "p string")
    got = {r.p: (r.q.valid, r.q.text) for r in df.select("p", parse_request(F.col("p")).alias("q")).collect()}
    assert got == {k: (v is not None, v) for k, v in cases.items()}
