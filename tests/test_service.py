"""Drafted replies against brute force, saved vocabularies, and models that earn their place in service."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest

from supportlens.functions import text as T
from supportlens.operators import features as FE
from supportlens.operators.curation import typed_inbound
from supportlens.plans import service


def _share(a, b):
    return len(a & b) / len(a | b) if a | b else 0.0


def test_a_saved_vocabulary_encodes_alike_and_keeps_unseen_words(spark, scratch):
    texts = spark.createDataFrame([("b a a",), (None,), ("c  b",)], "clean_text string")
    FE.word_ids(texts).save(scratch + "/words")
    loaded = FE.Vocabulary.load(spark, scratch + "/words")
    ids = {r.term: r.token_id for r in loaded.words.collect()}
    assert sorted(ids) == ["a", "b", "c"] and min(ids.values()) == 4 and len({*ids.values()}) == 3
    # made-up rows: an unseen word past the end of the sequence still counts, and a column keeps its name
    rows = [(1, "a new b", "x"), (2, None, "y"), (3, "c c c c c new", "z")]
    rows = spark.createDataFrame(rows, "id int, clean_text string, term string")
    got = {r.id: r for r in loaded.encode(rows, "clean_text", 6).collect()}
    assert got[1].input_ids == [1, ids["a"], 3, ids["b"], 2, 0] and (got[1].n_tokens, got[1].n_unknown, got[1].term) == (3, 1, "x")
    assert got[2].input_ids == [1, 2, 0, 0, 0, 0] and got[2].n_tokens == 0
    assert got[3].input_ids == [1] + [ids["c"]] * 4 + [2] and (got[3].n_tokens, got[3].n_unknown) == (6, 1)


def _labeled(spark, flip_from):
    """Made-up texts whose word tells the category; from one id on, labels are swapped."""
    rows = []
    for i in range(200):
        kind = i % 2 if i % 5 else 0
        label = kind if i < flip_from else 1 - kind
        rows.append((i, ("lost parcel", "wrong bill")[kind] + f" n{i}", ("shipping", "billing")[label]))
    return spark.createDataFrame(rows, "message_id long, clean_text string, category string")
