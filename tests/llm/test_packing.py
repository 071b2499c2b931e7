"""Packing against exhaustive search and the tokenizers library."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from supportlens.llm import packing as P
from supportlens.llm.bpe import read_tokenizer
from supportlens.llm.queries import WORD_VOCABULARY, tokenizer_path


def _fewest(items, size):
    best, rooms = len(items), []

    def go(k):
        nonlocal best
        if len(rooms) >= best:
            return
        if k == len(items):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= items[k]}:
            at = rooms.index(room)
            rooms[at] -= items[k]
            go(k + 1)
            rooms[at] += items[k]
        rooms.append(size - items[k])
        go(k + 1)
        rooms.pop()

    items = sorted(items, reverse=True)
    go(0)
    return best


def test_packings_are_the_smallest_possible():
    draw, improved = random.Random(1), 0
    for _ in range(400):
        size = draw.choice([20, 50, 100])
        top = draw.choice([size, size // 2, size // 3 * 2])
        items = [draw.randint(1, top) for _ in range(draw.randint(0, 10))]
        counts = Counter(items)
        packing = P.complete(counts, size)
        held = Counter()
        for lengths, many in packing:
            assert sum(lengths) <= size and many > 0
            held.update({x: n * many for x, n in Counter(lengths).items()})
        fewest = _fewest(items, size)
        assert held == counts and sum(n for _, n in packing) == fewest >= P.least_sequences(counts, size)
        improved += sum(n for _, n in P.best_fit(counts, size)) > fewest
    assert improved


def test_a_packing_does_not_grow_with_the_number_of_pieces():
    packing = P.complete(Counter({3000: 10**9, 1096: 10**9, 100: 10**10}))
    assert len(packing) < 20 and sum(n for _, n in packing) == 10**9 + 10**10 // 40


def test_words_encode_as_whole_texts_do():
    codec = Tokenizer.from_file(tokenizer_path(WORD_VOCABULARY))
    words = P.WordIds(read_tokenizer(tokenizer_path(WORD_VOCABULARY)))
    draw = random.Random(4)
    parts = [" ", "\n", "\t", "a", "Bé", "É", "é", "12", "'S", "'re", ".", "!?'", "\x1c", "\x85", " ", "<|endoftext|>", "<|", "漢", "ß", "µ", "Σ", "İ", "_"]
    for _ in range(3000):
        text = "".join(draw.choice(parts) for _ in range(12))
        assert np.frombuffer(words.encode(text), "<u4").tolist() == codec.encode(text, add_special_tokens=False).ids, repr(text)


def test_packed_documents(spark):
    codec = Tokenizer.from_file(tokenizer_path(WORD_VOCABULARY))
    draw = random.Random(2)
    # made-up texts of very different lengths, odd values and a repeated row
    texts = [None, "", "  ", "x" * 3000] + [" ".join(draw.choice(["one", "Two,", "três"]) for _ in range(draw.randint(1, 90))) for _ in range(200)] + ["far " * 700]
    docs = spark.createDataFrame([(k, t, "own") for k, t in enumerate(texts)], "doc_id long, text string, length string").repartition(3)
    pieces = P.cut_documents(docs, tokenizer_path(WORD_VOCABULARY), length=128)
    placed = P.place(pieces, 128)
    rows = placed.collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    packed = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in P.sequences(pieces, placed).collect()}
    for k, text in enumerate(texts):
        ids = np.array([*codec.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted(by_doc[k], key=lambda r: r.piece)
        assert [(r.piece, r.start, r.length) for r in own] == [(n, a, min(128, len(ids) - a)) for n, a in enumerate(range(0, len(ids), 128))]
        for r in own:
            part = ids[r.start : r.start + r.length]
            assert r.ids_crc32 == zlib.crc32(part.tobytes())
            assert (packed[r.sequence_id][r.offset : r.offset + r.length] == part).all()
    for own in by_sequence.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        assert sum(r.length for r in own) <= 128
    assert len(by_sequence) == P.least_sequences(Counter(r.length for r in rows), 128)


def test_nothing_to_pack(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert P.place(P.cut_documents(docs, tokenizer_path(WORD_VOCABULARY))).count() == 0


def test_repeated_ids_keep_every_row(spark):
    docs = spark.createDataFrame([(1, "same text"), (1, "same text"), (None, "no id")] * 20, "doc_id long, text string")
    rows = P.place(P.cut_documents(docs, tokenizer_path(WORD_VOCABULARY)), 4096).collect()
    assert len(rows) == 60 and len({(r.sequence_id, r.offset) for r in rows}) == 60
