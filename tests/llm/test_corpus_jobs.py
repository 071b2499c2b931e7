"""Corpus jobs against brute force, exact round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from supportlens.llm import (
    bpe,
    graph,
    licenses,
    passages,
    personal_data,
    recurrent,
    repeats,
    similar_sets,
    token_files,
    toxicity,
    vectors,
)
from supportlens.llm import words as W
from supportlens.llm.queries import tokenizer_path
from supportlens.workspace import materialize, scratch_path

SCHEMA = "doc_id long, text string, lang string, score string, node string"
ODD = [None, "", "  \n ", "a", "É 😀\tb", "x" * 5000, "a b " * 3000]


def _words(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall("[^\x20\x09-\x0d]+", lower)


def _texts():
    """Made-up texts: near copies of one base, a shared passage, odd values and a repeated row."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 7)))
    base = [word() for _ in range(200)]
    passage = [word() for _ in range(60)]
    texts = [" ".join(base)]
    for edits in (1, 2, 5, 12):
        other = list(base)
        for _ in range(edits):
            other[draw.randrange(200)] = word()
        texts.append(" ".join(other))
    texts += [" ".join([word() for _ in range(n)] + passage + [word() for _ in range(n)]) for n in (0, 7, 90)]
    return texts + ODD + [texts[0]]


@pytest.fixture(scope="module")
def rows():
    return [(i * 3, t, "en", "kept", None) for i, t in enumerate(_texts())] + [(0, _texts()[0], "en", "kept", None), (None, "null id", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_similar_documents(docs, rows, width, percent):
    sets = []
    for _, text, *_ in rows:
        w = _words(text)
        sets.append({tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set())
    parent = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = parent[a], parent[b]
                parent = [new if p == old else p for p in parent]
    ids = [r[0] for r in rows]
    want = [(ids[i], len(sets[i]), min((ids[j] for j in range(len(rows)) if parent[j] == parent[i] and ids[j] is not None), default=None)) for i in range(len(rows))]
    got = [tuple(r) for r in similar_sets.similar_documents(docs, width, percent).collect()]
    assert sorted(map(str, got)) == sorted(map(str, want))
    kept = similar_sets.keep_one_of_each(docs, width, percent)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted({str(c) for i, _, c in want if i == c} | {"None"})


def test_sketches_part_loose_groups_and_keep_similar_sets(spark):
    # made-up texts: 40 families of three near copies, all taken for candidates of each other
    draw = random.Random(5)
    data = []
    for family in range(40):
        words = [f"w{draw.random()}" for _ in range(draw.randint(40, 300))]
        data += [(3 * family + k, " ".join(words + [f"end{k}"])) for k in range(3)]
    texts = spark.createDataFrame(data, "doc_id long, text string").withColumn("text_key", F.xxhash64("text"))
    sets = materialize(similar_sets.document_sets(texts, 5))
    one_group = sets.select(F.col("set_id").alias("node"), F.lit(1).cast("long").alias("component"))
    tied = similar_sets.components(similar_sets.sketch_links(sets, one_group, 80)).join(sets, F.col("node") == F.col("set_id"))
    groups = sorted(sorted(r[0]) for r in tied.groupBy("component").agg(F.collect_list("doc_id")).select("collect_list(doc_id)").collect())
    assert groups == [[3 * k, 3 * k + 1, 3 * k + 2] for k in range(40)]


def test_components_by_star_rounds(spark):
    draw = random.Random(2)
    links = [(i, i + 1) for i in range(40)] + [(100, draw.randrange(101, 160)) for _ in range(60)] + [(7, 7), (None, 3)]
    df = spark.createDataFrame(links, "x long, y long")
    for finish in (0, 1000):
        got = {r.node: r.component for r in graph.components(df, finish).collect()}
        assert got == {n: 0 if n <= 40 else 100 for a, b in links[:-2] for n in (a, b)}


@pytest.mark.parametrize("crowded", [1, 30, repeats.CROWDED])
def test_repeated_passages(docs, rows, crowded):
    seen, want = Counter(), set()
    for _, text, *_ in rows:
        w = _words(text)
        seen.update(tuple(w[k : k + 50]) for k in range(len(w) - 49))
    for doc, text, *_ in rows:
        w = _words(text)
        want |= {(doc, k + j) for k in range(len(w) - 49) if seen[tuple(w[k : k + 50])] > 1 for j in range(50)}
    got = repeats.repeated_passages(docs, crowded=crowded).collect()
    assert {(r.doc_id, k) for r in got for k in range(r.start_word, r.end_word)} == want


def test_benchmark_leaks(spark, docs):
    item = _texts()[0][100:400]
    edited = item[:90] + "#" + item[92:200] + "zz" + item[200:]
    benchmark = spark.createDataFrame([(1, edited), (2, "nowhere in these made-up texts " * 4), (3, None), (4, "a")], "item_id long, text string")
    found = passages.find_leaks(docs.where("doc_id = 0"), benchmark).distinct().collect()
    assert [(r.doc_id, r.item_id, r.start_byte, r.end_byte, r.edits) for r in found] == [(0, 1, 100, 400, 4)]
    clean = passages.without_leaks(docs, benchmark)
    assert clean.columns == docs.columns
    assert clean.where("doc_id = 0").count() == 0 and clean.where("doc_id = 15 OR doc_id IS NULL").count() == 2


def test_near_vectors(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 20))
    values = [(centres[i % 6] + draw.normal(size=20) * 0.25 * (i % 5)).tolist() for i in range(120)]
    values[7] = values[1]
    made = [(i, v, i % 2) for i, v in enumerate(values)]
    odd = [(200, None, 1), (201, [0.0] * 20, 1), (202, [float("nan")] * 20, 1), (203, values[0], None), (204, [1.0, 2.0], 1), (205, [], 1)]
    df = spark.createDataFrame(made + odd, "vec_id long, embedding array<double>, label int")
    unit = np.array(values) / np.linalg.norm(values, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.arange(120)[:, None] % 2 == np.arange(120) % 2)
    got = {r.vec_id: r for r in vectors.near_vectors(df).collect()}
    assert len(got) == 126
    reach = near.copy()
    for _ in range(7):
        reach = reach @ reach
    for i in range(120):
        assert (got[i].n_links, got[i].component_id) == (near[i].sum() - 1, int(np.flatnonzero(reach[i])[0]))
    assert all(got[i].n_links == 0 and got[i].kept for i in range(200, 206))


def test_token_round_trip_and_files(spark, docs, rows):
    codec = Tokenizer.from_file(tokenizer_path())
    ids = [codec.encode(r[1] or "", add_special_tokens=False).ids for r in rows]
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = [(r[0], len(i), sha(",".join(map(str, i))), sha(codec.decode(i, skip_special_tokens=False))) for r, i in zip(rows, ids, strict=True)]
    got = [tuple(r) for r in bpe.round_trip_digests(docs, tokenizer_path()).collect()]
    assert sorted(map(str, got)) == sorted(map(str, want))
    shards = token_files.write_token_files(docs, tokenizer_path(), scratch_path(spark, "tokens"), length=64)
    read = token_files.read_documents(shards, token_files.crc32_of_ids).orderBy("start").collect()
    crc = [(r[0], len(i) + 1, zlib.crc32(np.array([*i, 2], "<u4").tobytes())) for r, i in zip(rows, ids, strict=True)]
    assert sorted(str((r.doc_id, r.n_tokens, r.value)) for r in read) == sorted(map(str, crc))
    assert [r.start for r in read] == np.cumsum([0, *(r.n_tokens for r in read)])[:-1].tolist()


def test_pieces_join_up_to_whole_texts():
    codec = Tokenizer.from_file(tokenizer_path())
    words = bpe.WordIds(bpe.read_tokenizer(tokenizer_path()))
    draw = random.Random(4)
    for _ in range(300):
        text = "".join(draw.choice([" ", "\n", "\t", "a", "Bé", "1", "'s", ".", "\x1c", " ", "<|endoftext|>", "漢"]) for _ in range(12))
        assert words.encode(text).tolist() == codec.encode(text, add_special_tokens=False).ids, repr(text)


def test_texts_are_encoded_together_and_words_once():
    words = bpe.WordIds(bpe.read_tokenizer(tokenizer_path()), kept=0)
    draw = random.Random(4)
    parts = [" ", "\n", "\t", "a", "Bé", "1", "'s", ".", ",", "×", "\x00", "\x1c", "\u00a0", "\u3000", "—", "<|endoftext|>", "漢"]
    texts = [None, "", *("".join(draw.choices(parts, k=12)) for _ in range(2000))]
    ids, size = words.encode_all(pa.array(texts).slice(1))
    want = [words.codec.encode(t, add_special_tokens=False).ids for t in texts[1:]]
    assert size.tolist() == [len(x) for x in want] and ids.tolist() == [i for x in want for i in x]
    asked = []
    encode = words._encode_pieces
    words._encode_pieces = lambda keys: asked.extend(keys) or encode(keys)
    words.encode_all(pa.array(["two words, two words. two", " words two"]))
    assert sorted(asked) == [b" two", b" words", b",", b".", b"two"]


def test_recoded_texts_and_ids(docs, rows):
    codec = Tokenizer.from_file(tokenizer_path())
    ids = [codec.encode(r[1] or "", add_special_tokens=False).ids for r in rows]
    want = [(r[0], codec.decode(i, skip_special_tokens=False), *r[2:], len(i), i) for r, i in zip(rows, ids, strict=True)]
    got = bpe.recode(docs, tokenizer_path())
    assert got.columns == [*docs.columns, "n_tokens", "token_ids"]
    assert sorted(str(tuple(r)) for r in got.collect()) == sorted(map(str, want))
    pieces = pa.array([b"\xc3", b"a"])  # half a letter
    assert bpe.spell(pieces, np.array([0, 1, 1], "<u4"), np.array([0, 2, 3, 3])).to_pylist() == ["\ufffda", "a", ""]


def test_recoding_does_not_remember_the_words_it_meets():
    # made-up words, each of which occurs once
    texts = (" ".join(f"w{k}x{i}" for i in range(40_000)) for k in range(6))
    batches = (pa.RecordBatch.from_arrays([pa.array([t])], ["text"]) for t in texts)
    known, held = {b" common": b"\0\0\0\0"}, []
    tracemalloc.start()
    for _ in bpe._recoded(batches, [], bpe.read_tokenizer(tokenizer_path()), known):
        held.append(tracemalloc.get_traced_memory()[0])
    tracemalloc.stop()
    assert len(known) == 1 and held[-1] - held[0] < 2 << 20


def test_toxicity_on_held_out_labels(spark, medium_dir):
    table = spark.read.parquet(os.path.join(medium_dir, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(medium_dir, "labels.parquet"))
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scored = toxicity.score(table, toxicity.train(table, labels.where(~held)))
    out = scored.select("doc_id", "score").join(labels.where(held), "doc_id").toPandas()
    assert ((out["score"] >= 0.7) == (out["toxic"] == 1)).mean() >= 0.93


def test_words_of_many_texts_are_split_in_small_blocks(monkeypatch):
    texts = pa.array([None, "", *(f"Some words, {i} " * 5000 for i in range(60))])
    rows = pa.RecordBatch.from_arrays([texts, pa.array([i % 2 for i in range(len(texts))])], ["text", "toxic"])
    whole, sizes, split = W.split(texts), [], W.split
    monkeypatch.setattr(W, "split", lambda column: sizes.append(column.nbytes) or split(column))
    ((found, toxic),) = toxicity._labeled(iter([rows]))
    assert max(sizes) < 1.1 * W.BLOCK_BYTES and toxic.tolist() == rows.column("toxic").to_pylist()
    assert all((getattr(found, k) == getattr(whole, k)).all() for k in ("hashes", "first", "stems"))


def test_only_labeled_texts_are_moved_to_their_labels(spark):
    docs = spark.range(20000).selectExpr("id AS doc_id", "'text' AS text")
    some = spark.range(0, 20000, 10).selectExpr("int(id) AS doc_id")
    kept = {r.doc_id for r in toxicity._perhaps_labeled(docs, some).collect()}
    assert kept >= set(range(0, 20000, 10)) and len(kept) < 2100


def test_every_labeled_document_counts_for_toxicity(spark):
    # made-up documents: with one kind of label, all scores are its share of all of them
    docs = spark.range(9000).selectExpr("id AS doc_id", "concat('word ', id % 7) AS text", "'en' AS lang")
    clean = toxicity.train(docs, docs.selectExpr("doc_id", "0 AS toxic"))
    assert toxicity.score(docs.limit(1), clean).first().score == pytest.approx(0.5 / 9001) and clean.cutoffs == {}
    scored = spark.range(9000).selectExpr("if(id < 8990, 'en', null) AS lang", "id / 9000 AS score", "int(id >= 5400 OR id = 9) AS toxic")
    assert toxicity.calibrate(scored) == {"en": pytest.approx(0.6, abs=0.002)}


def test_personal_data(spark):
    # made-up addresses and numbers
    texts = ["Mail a@b.c%x@d.e, 1.2.3.4.5 or 999.1.1.1", "+1 (806) 555-0902, 4111 1111 1111 1111 and 4111111111111112", "é😀 me@ex.com", "1" * 4000, None, ""]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.s for r in personal_data.personal_data(df).select("doc_id", personal_data.listed(F.col("exact")).alias("s")).collect()}
    assert got == {0: "email:5:10,email:10:16,ip:18:25", 1: "phone:0:17,card:19:38", 2: "email:3:12", 3: "", 4: "", 5: ""}
    masked = {r.doc_id: r.text for r in personal_data.redact(df).collect()}
    assert masked[2] == "é😀 <email>" and masked[3] == texts[3] and masked[4] is None


def test_national_numbers_and_letter_only_passwords(spark):
    # made-up numbers and passwords
    texts = [
        "call 806-555-0902.", "or (806) 555-0902 today", "SSN 078-05-1120", "phone: 5550902", "password: correcthorse",
        "on 2024-01-05 it was 12345.678", "nothing: correcthorse", "2123465659789240",
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = [r.text for r in personal_data.redact(df).orderBy("doc_id").collect()]
    assert masked == ["call <secret>.", "or <secret> today", "SSN <secret>", "phone: <secret>", "password: <secret>", *texts[5:]]


def test_trees_learn_from_every_proposed_span(spark, monkeypatch):
    # made-up passwords and digests
    key = F.md5(F.col("id").cast("string").cast("binary"))
    text = F.when(F.col("id") % 2 == 0, F.concat(F.lit("password: "), key)).otherwise(key)
    learned = []

    class Spy(personal_data.GBTClassifier):
        def fit(self, rows):
            learned.append(rows.agg(F.sum("spans")).first()[0])
            return super().fit(rows)

    monkeypatch.setattr(personal_data, "GBTClassifier", Spy)
    found = personal_data.personal_data(spark.range(30_000).select(F.col("id").alias("doc_id"), text.alias("text")))
    assert found.where("size(spans) = 1 AND doc_id % 2 = 0").count() == 15_000
    assert learned[0] > 23_000  # four fifths; the rest sets the threshold


def test_license_spans(spark):
    df = spark.createDataFrame([(1, "x\nLicensed under the  apache License, Version 2.0."), (2, "licensed"), (3, None)], "doc_id long, text string")
    assert [(r.doc_id, r.license) for r in licenses.license_spans(df).collect()] == [(1, "Apache-2.0")]


def test_whole_and_partial_license_texts(spark):
    texts = dict(licenses.known_templates())
    later = texts["GPL-2.0-text"][9000:12000]
    names = [n for n in texts if n.endswith("-text")]
    rows = [(k, "é before\n" + texts[n].replace("\n", "\n  ")) for k, n in enumerate(names)]
    df = spark.createDataFrame([*rows, (100, later), (101, "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.")], "doc_id long, text string")
    got = {}
    for r in licenses.license_spans(df).collect():
        got.setdefault(r.doc_id, []).append(r)
    for k, name in enumerate(names):
        best = max(got[k], key=lambda r: r.end_byte - r.start_byte)
        assert best.license == name and best.coverage > 0.99
        assert best.end_byte - best.start_byte > 0.97 * len(rows[k][1].strip()) - 10
    assert [r.license for r in got[100]] == ["GPL-2.0-text"] and 0.1 < got[100][0].coverage < 0.2
    assert [r.license for r in got[101]] == ["CC-BY-SA-4.0"]


def test_edited_license_notices(spark):
    draw = random.Random(8)
    notices = ["All rights reserved.", "Released under the MIT License", "Licensed under the Apache License, Version 2.0"]
    made = ["All rights, reserved.", "Released under our MIT License"]
    for notice in notices * 20:  # every fifth letter replaced, which leaves no five letters in a row
        letters = list(notice)
        for at in range(draw.randrange(1, 5), len(letters), 5):
            letters[at] = "#"
        made.append("x" * draw.randrange(30) + " " + "".join(letters) + " and more")
    found = licenses.license_spans(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string"))
    assert {r.doc_id for r in found.where("coverage >= 0.8").collect()} == set(range(len(made)))


def test_language_model(docs, rows):
    counts = materialize(recurrent.word_counts(docs))
    model = recurrent.train(docs, counts)
    seen = Counter(w for r in rows for w in [*_words(r[1]), "\0"])
    total, distinct = sum(seen.values()), len(seen)
    want = sorted(sum(math.log10((seen[w] + 1) / (total + distinct + 1)) for w in [*_words(r[1]), "\0"]) for r in rows)
    got = recurrent.score(docs, model, counts).collect()
    assert np.allclose(sorted(r.base_score for r in got), want)
    assert all(r.n_known == r.n_tokens and r.score < 0 for r in got)


def test_language_model_learns_from_every_document(spark):
    made = spark.range(5000).selectExpr("id AS doc_id", "concat('made up text ', id % 7) AS text").repartition(3)
    model = recurrent.train(made, materialize(recurrent.word_counts(made)))
    assert model.learned == model.tokens == 5000 * 5


def test_texts_are_split_into_words_once_for_all_passes(spark, monkeypatch):
    docs = spark.range(3000).selectExpr("id AS doc_id", "concat('some words ', id % 7) AS text")
    passes, learn = [], recurrent._learn
    monkeypatch.setattr(recurrent, "_learn", lambda texts, model: passes.append(texts) or learn(texts, model))
    model = recurrent.train(docs, materialize(recurrent.word_counts(docs)))
    assert model.learned == 12000 and len(passes) == recurrent.EPOCHS
    assert all(p.columns == ["symbols"] and p.inputFiles() for p in passes)


def test_long_documents_are_learned_from_to_their_end():
    symbols = np.array([2, 3] * 2000 + [4, 5, 6] * 4000 + [recurrent.END])
    network = recurrent.Network(np.bincount(symbols, minlength=recurrent.VOCABULARY))
    tail, first = np.array([4, 5, 6] * 20 + [recurrent.END]), np.array([0, 61])
    before = network.score(tail, first)[0]
    for _ in range(20):
        assert network.fit([(symbols, np.array([0, len(symbols)]))]) == len(symbols)
    assert network.score(tail, first)[0] > before / 2


def test_empty_tables(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    counts = materialize(recurrent.word_counts(empty))
    shards = token_files.write_token_files(empty, tokenizer_path(), scratch_path(spark, "tokens"))
    for out in (
        similar_sets.keep_one_of_each(empty), repeats.repeated_passages(empty), passages.without_leaks(empty, benchmark),
        toxicity.score(empty, toxicity.train(empty, labels)), personal_data.redact(empty), licenses.license_spans(empty),
        bpe.recode(empty, tokenizer_path()), token_files.read_documents(shards, token_files.crc32_of_ids),
        recurrent.score(empty, recurrent.train(empty, counts), counts),
        vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")),
    ):
        assert out.count() == 0


def test_gradients_of_the_network_equal_finite_differences():
    draw = np.random.default_rng(7)
    network = recurrent.Network(draw.integers(1, 99, recurrent.VOCABULARY))
    for k, v in network.weights.items():
        network.weights[k] = v + draw.normal(0, 0.5, v.shape)
    before = draw.integers(0, 40, (6, 5))
    symbol = draw.integers(0, recurrent.VOCABULARY, (6, 5))
    before[3, 2], symbol[4:, 4] = recurrent.END, -1
    start = draw.normal(size=(5, recurrent.STATE))

    def loss():
        """The mean loss by a plain pass with one state after the other."""
        w, total, n = network.weights, 0.0, 0
        for lane in range(5):
            h = start[lane]
            for t in range(6):
                h = h * (before[t, lane] != recurrent.END)
                x, u = (np.split(v, 3) for v in (w["x"][before[t, lane]], h @ w["u"]))
                keep, reset = (1 / (1 + np.exp(-x[k] - u[k])) for k in (0, 1))
                fresh = np.tanh(x[2] + reset * u[2])
                h = keep * h + (1 - keep) * fresh
                if symbol[t, lane] >= 0:
                    group, member = divmod(int(symbol[t, lane]), recurrent.PER_CLASS)
                    for scores, at in ((h @ w["c"] + w["cb"], group), (h @ w["w"][group] + w["wb"][group], member)):
                        total -= scores[at] - np.log(np.exp(scores).sum())
                    n += 1
        return total / n

    slope, _ = network.slopes(before, symbol, start)
    for k, weight in network.weights.items():
        busy = np.argsort(-np.abs(slope[k]).ravel())[:6]
        for at in [*busy, *draw.integers(0, weight.size, 3)]:
            old, found = weight.flat[at], []
            for step in (1e-4, -1e-4):
                weight.flat[at] = old + step
                found.append(loss())
            weight.flat[at] = old
            assert np.isclose((found[0] - found[1]) / 2e-4, slope[k].flat[at], rtol=1e-3, atol=1e-6)


def test_callers_columns_come_back_unchanged(spark):
    names = ["_key", "_rows", "_kept", "key", "rows", "kept", "text_key", "text_hash", "spans", "_spans", "score", "toxic", "doc"]
    # made-up rows: a near copy and an address
    rows = [(1, "mail me at a.b@example.com " * 9, "en"), (2, "mail me at a.b@example.com " * 9, "en"), (3, None, None), (4, "clean", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumns({n: F.lit(f"own {n}") for n in names})
    own = tuple(f"own {n}" for n in names)
    clean = toxicity.train(docs, docs.selectExpr("doc_id", "0 AS toxic"))
    for kept, ids in ((similar_sets.keep_one_of_each(docs), [1, 3, 4]), (personal_data.redact(docs), [1, 2, 3, 4]), (toxicity.without_toxic(docs, clean), [1, 2, 3, 4])):
        assert kept.columns == docs.columns
        assert sorted((r.doc_id, r[3:]) for r in kept.collect()) == [(i, own) for i in ids]
