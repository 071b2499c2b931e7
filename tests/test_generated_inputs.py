"""Generated inputs against independent Python statements of the same rules."""

from __future__ import annotations

import datetime
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from supportlens.functions import text as T
from supportlens.operators import labeling as L

CANDIDATES = L.Candidates(
    names=("billing issue", "shipping problem", "other"),
    seed_terms=(("refund", "charge"), ("late", "parcel"), ()),
)
PIECES = ["refund", "charge", "late", "parcel", "later", "xlate", "refunds", "@a", "x", " ", "  ", "\t", "\n", "\x0b", " ", ""]


def _python_scores(text):
    tokens = re.findall(r"[^ \t\n\x0b\x0c\r]+", text or "")
    return [float(sum(t in terms for t in tokens)) if terms else 0.5 for terms in CANDIDATES.seed_terms]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PIECES), max_size=12).map("".join), min_size=1, max_size=40))
def test_seed_term_scores(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "t string")
    got = [r[0] for r in df.select(L.keyword_scores(F.col("t"), CANDIDATES)).collect()]
    assert got == [_python_scores(t) for t in texts + [None]]


MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
SHAPE = re.compile(r"[A-Za-z]+ (" + "|".join(MONTHS) + r") ([0-9]{1,2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) ([+-])([0-9]{2})([0-9]{2}) ([0-9]{4})")


def _python_time(text):
    m = SHAPE.fullmatch(text or "")
    if not m:
        return None
    mon, day, hh, mm, ss, sign, oh, om, year = m.groups()
    try:
        local = datetime.datetime(int(year), MONTHS.index(mon) + 1, int(day), int(hh), int(mm), int(ss))
    except ValueError:
        return None
    offset = datetime.timedelta(hours=int(oh), minutes=int(om))
    return local - offset if sign == "+" else local + offset


times = st.builds(
    lambda wd, mon, day, hh, mm, ss, sign, oh, om, year, tail: f"{wd} {mon} {day} {hh}:{mm}:{ss} {sign}{oh}{om} {year}{tail}",
    st.sampled_from(["Tue", "Wednesday", "X", "1"]),
    st.sampled_from(MONTHS + ["March", "mar"]),
    st.sampled_from(["1", "01", "9", "28", "29", "30", "31", "32"]),
    st.sampled_from(["00", "09", "23", "24"]),
    st.sampled_from(["00", "59", "60"]),
    st.sampled_from(["00", "59"]),
    st.sampled_from(["+", "-"]),
    st.sampled_from(["00", "05", "14"]),
    st.sampled_from(["00", "30"]),
    st.sampled_from(["2024", "2026", "1999"]),
    st.sampled_from(["", " x", " "]),
)


@settings(max_examples=10, deadline=None)
@given(st.lists(times, min_size=1, max_size=40))
def test_time_parsing(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(T.parse_time("t")).collect()]
    assert got == [_python_time(t) for t in texts]


json_values = st.recursive(
    st.none() | st.booleans() | st.integers(-10**6, 10**6) | st.text(max_size=8),
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.text(max_size=4), inner, max_size=3),
    max_leaves=6,
)
bodies = st.one_of(
    st.dictionaries(st.sampled_from(["text", "Text", "lang", "x"]), json_values, max_size=3),
    json_values,
)


def _python_request(payload):
    import json

    try:
        body = json.loads(payload)
    except ValueError:
        return (False, None)
    if isinstance(body, dict) and isinstance(body.get("text"), str):
        return (True, body["text"])
    return (False, None)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(bodies, st.booleans(), st.booleans()), min_size=1, max_size=30))
def test_request_validation(spark, cases):
    import json

    from supportlens.functions.requests import parse_request

    payloads = []
    for body, cut, ascii_only in cases:
        # made-up request bodies; some are cut short to make them malformed
        text = json.dumps(body, ensure_ascii=ascii_only)
        payloads.append(text[: len(text) // 2] if cut and len(text) > 2 else text)
    df = spark.createDataFrame([(p,) for p in payloads], "p string")
    got = [(r.valid, r.text) for r in df.select(parse_request(F.col("p")).alias("r")).select("r.*").collect()]
    assert got == [_python_request(p) for p in payloads]
