"""Seed-term labels, score arrays, softmax, arg-max, rounding and request validation."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from supportlens.functions import scores as SC
from supportlens.functions.requests import parse_request
from supportlens.operators import labeling as L

CANDIDATES = L.Candidates(
    names=("billing issue", "shipping problem", "product defect", "customer service", "other"),
    seed_terms=(
        ("billing", "invoice", "payment", "refund", "charge"),
        ("shipping", "delivery", "late", "parcel", "tracking"),
        ("defect", "broken", "faulty", "damaged", "quality"),
        ("service", "agent", "support", "rude", "waiting"),
        (),
    ),
)


def test_labels(spark):
    # made-up cleaned messages
    rows = [("delivery is late",), ("",), ("late refund",), (None,), (" ",), ("refund refund late",), ("Refund",)]
    df = spark.createDataFrame(rows, "clean_text string")
    got = [r.category for r in L.classify(df, CANDIDATES).collect()]
    assert got == ["shipping problem", "unknown", "billing issue", "unknown", "other", "billing issue", "other"]


def test_long_scores(spark):
    df = spark.createDataFrame([(1, "late late parcel"), (2, ""), (3, None)], "message_id int, clean_text string")
    got = sorted((r.message_id, r.category, r.label_order, r.score) for r in L.scores_long(df, CANDIDATES).collect())
    assert len(got) == 5
    assert (1, "shipping problem", 1, 3.0) in got and (1, "other", 4, 0.5) in got


def _arrays(spark, arrays, fn):
    df = spark.createDataFrame([(a,) for a in arrays], "a array<double>")
    return [r[0] for r in df.select(fn(F.col("a"))).collect()]


def test_softmax_argmax_and_confidence(spark):
    logits = [[2.0, 1.0, 0.0], [1.0, 3.0, 3.0], [1000.0, 1001.0], [0.0, 0.0, 0.0, 0.0, 0.0]]
    probs = _arrays(spark, logits, SC.softmax)
    for p in probs:
        assert math.isclose(sum(p), 1.0, rel_tol=1e-12) and all(x > 0 for x in p)
    assert _arrays(spark, logits, SC.argmax) == [0, 1, 1, 0]
    conf = _arrays(spark, probs, lambda a: SC.round_single_precision(F.array_max(a)))
    assert conf == [0.665, 0.468, 0.731, 0.2]


def test_softmax_shift_invariant(spark):
    a, b = _arrays(spark, [[1.0, 2.0, 5.0], [101.0, 102.0, 105.0]], SC.softmax)
    assert all(math.isclose(x, y, rel_tol=1e-12) for x, y in zip(a, b))


def test_half_even_rounding(spark):
    df = spark.createDataFrame([(0.3125,), (0.3135,), (0.6665,)], "p double")
    got = [r[0] for r in df.select(SC.round_single_precision(F.col("p"))).collect()]
    assert got[0] == 0.312


def test_response_json(spark):
    df = spark.createDataFrame([("billing issue", 0.665)], "label string, confidence double")
    body = df.select(SC.response_json(F.col("label"), F.col("confidence"))).first()[0]
    assert json.loads(body) == {"label": "billing issue", "confidence": 0.665}


# made-up request bodies, some deliberately malformed
REQUESTS = [
    ('{"text": "Where is my parcel?"}', True, "Where is my parcel?"),
    ('{"text": ""}', True, ""),
    ('{"text": "a", "extra": 1}', True, "a"),
    ('{"extra": [1], "text": "caf\\u00e9"}', True, "café"),
    ('{"text": 7}', False, None),
    ('{"text": true}', False, None),
    ('{"text": null}', False, None),
    ('{"text": ["a"]}', False, None),
    ('{"text": {"a": "b"}}', False, None),
    ('{"Text": "a"}', False, None),
    ("{}", False, None),
    ('["text"]', False, None),
    ('"text"', False, None),
    ('{"text": "cut', False, None),
    ("not json", False, None),
    ("", False, None),
    (None, False, None),
]


@pytest.mark.parametrize("payload,valid,text", REQUESTS)
def test_request_validation(spark, payload, valid, text):
    df = spark.createDataFrame([(payload,)], "payload string")
    r = df.select(parse_request(F.col("payload")).alias("r")).first().r
    assert (r.valid, r.text) == (valid, text)
    assert (r.reason is None) == valid
    if not valid:
        assert r.reason


def test_seed_term_counts_match_token_comparison(spark):
    from supportlens.functions import text as T

    # made-up seed terms with regex metacharacters, prefixes, a space and an empty term
    odd = L.Candidates(
        names=("a", "b", "c", "d"),
        seed_terms=(("c++", "a.b", "late"), ("later", "la"), ("two words", ""), ("\\E", "x")),
    )
    texts = ["late later la c++ a.b axb", "late\tlate\nlate", "two words", "", None, "\\E x \\Ex", "c+++ lat"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(L.keyword_scores(F.col("t"), odd)).collect()]
    toks = T.tokens("t")
    want_col = F.array(*[F.size(F.filter(toks, L._is_one_of(terms))).cast("double") for terms in odd.seed_terms])
    want = [r[0] for r in df.select(want_col).collect()]
    assert got == want
    assert got[0] == [3.0, 2.0, 0.0, 0.0] and got[1] == [3.0, 0.0, 0.0, 0.0]
