"""Features and models: label ids, vocabulary, sequences, naive Bayes, logistic regression, bundles."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from supportlens.operators import features as FE
from supportlens.operators import joins as J
from supportlens.operators import logistic
from supportlens.plans import training

LABELED = "message_id long, clean_text string, category string"

# made-up training rows, with a repeat, null and empty text, and padding spaces
ROWS = [
    (5, "delivery is late", "shipping problem"),
    (1, "", "unknown"),
    (3, "late refund", "billing issue"),
    (3, "late refund", "billing issue"),
    (9, None, "unknown"),
    (7, " ", "other"),
    (8, "my refund  never came ", "billing issue"),
    (2, "parcel late again", "shipping problem"),
    (4, "screen broken on arrival", "product defect"),
    (6, "agent was rude", "customer service"),
]


def test_label_dictionary_by_first_appearance(spark):
    df = spark.createDataFrame(ROWS, LABELED)
    got = {r.category: r.label for r in FE.label_dictionary(df).collect()}
    assert got == {
        "unknown": 0,
        "shipping problem": 1,
        "billing issue": 2,
        "product defect": 3,
        "customer service": 4,
        "other": 5,
    }
    shuffled = {r.category: r.label for r in FE.label_dictionary(df.repartition(5, "category")).collect()}
    assert shuffled == got


def test_padding(spark):
    df = spark.createDataFrame([([],), ([7, 8],), ([7, 8, 9, 10, 11],)], "ids array<int>")
    ids, mask, types = FE.pad_sequence(F.col("ids"), 6)
    got = [(r[0], r[1], r[2]) for r in df.select(ids, mask, types).collect()]
    assert got == [
        ([1, 2, 0, 0, 0, 0], [1, 1, 0, 0, 0, 0], [0] * 6),
        ([1, 7, 8, 2, 0, 0], [1, 1, 1, 1, 0, 0], [0] * 6),
        ([1, 7, 8, 9, 10, 2], [1, 1, 1, 1, 1, 1], [0] * 6),
    ]


def test_sequences_laws(spark):
    df = spark.createDataFrame(ROWS, LABELED)
    vocab = FE.vocabulary(df)
    ids = [r.token_id for r in vocab.collect()]
    assert len(set(ids)) == len(ids) and min(ids) >= 3
    seqs = FE.fixed_length_sequences(df, vocab, "clean_text", 5).collect()
    assert len(seqs) == len(ROWS)
    by_text = {}
    for r in seqs:
        assert len(r.input_ids) == len(r.attention_mask) == len(r.token_type_ids) == 5
        assert sum(r.attention_mask) == min(r.n_tokens, 3) + 2
        by_text.setdefault(r.clean_text, set()).add(tuple(r.input_ids))
    assert all(len(v) == 1 for v in by_text.values())


@pytest.mark.parametrize(
    "how,null_safe", [("inner", False), ("inner", True), ("left", False), ("left", True), ("left_semi", False)]
)
def test_hot_key_split_equals_plain_join(spark, how, null_safe):
    # made-up skewed rows: one key holds most of them, some keys are null, some have no partner
    data = [("hot" if i % 3 else (None if i % 10 == 0 else f"k{i % 50}"), i) for i in range(3000)]
    rows = spark.createDataFrame(data, "term string, i int")
    per_key = (
        rows.where(~F.col("term").isin("k7", "k8"))
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("w"), F.max("i").alias("top"))
    )
    split = J.attach_by_key(rows, per_key, "term", how=how, null_safe=null_safe, weight="w", broadcast_rows=0, max_hot=10)
    right = per_key.withColumnRenamed("term", "t2")
    cond = rows["term"].eqNullSafe(right["t2"]) if null_safe else rows["term"] == right["t2"]
    plain = rows.join(right, cond, how).drop("t2")
    assert split.columns == plain.columns
    assert sorted(split.collect(), key=repr) == sorted(plain.collect(), key=repr)


def _numpy_logistic(x, y, k, reg, steps=20000, lr=0.5):
    n, d = x.shape
    w, b = np.zeros((d, k)), np.zeros(k)
    onehot = np.eye(k)[y]
    for _ in range(steps):
        z = x @ w + b
        z -= z.max(axis=1, keepdims=True)
        p = np.exp(z)
        p /= p.sum(axis=1, keepdims=True)
        g = (p - onehot) / n
        w -= lr * (x.T @ g + reg * w)
        b -= lr * g.sum(axis=0)
    z = x @ w + b
    z -= z.max(axis=1, keepdims=True)
    p = np.exp(z)
    return p / p.sum(axis=1, keepdims=True)


def test_holdout_beats_majority(spark, medium_dir):
    row = training.holdout_evaluation(spark, medium_dir).first()
    assert row.accuracy > row.majority_accuracy
    share = row.n_test / (row.n_test + row.n_train)
    assert 0.15 <= share <= 0.25


def test_split_keeps_repeats_together(spark, medium_dir):
    labeled = spark.read.parquet(os.path.join(medium_dir, "labeled_texts.parquet"))
    train_part, test_part = training.holdout_split(labeled)
    assert train_part.select("message_id").intersect(test_part.select("message_id")).count() == 0
    assert train_part.count() + test_part.count() == labeled.count()
