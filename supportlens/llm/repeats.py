"""Passages that repeat word for word across documents, found with a sparse suffix array.

Only suffixes that start at anchors are kept: the positions whose four-word
hash is the smallest among 20 in a row. Anchors depend on the words alone, so
both copies of a repeated passage have theirs in the same places. Suffixes are
brought together by their next words, compared with their neighbours, and
every match is extended to the left and right to its exact ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supportlens.llm import words as W
from supportlens.llm.filters import KeyFilter
from supportlens.workspace import materialize

LEAST_WORDS = 50
GRAM_WORDS = 4
WINDOW = 20  # successive grams of which one is an anchor
CROWDED = 10_000  # heads that hold more than one in so many suffixes are crowded
MOST_TOGETHER = 1_000_000  # suffixes with the same head that one task compares, at most: about 200 MB
CHUNK = 1 << 18  # positions looked at in one go

HEADS_SCHEMA = "head long, n long"
SUFFIX_SCHEMA = "head long, doc_id long, at long, runs binary"
WINDOW_SCHEMA = "run long, sure boolean, doc_id long, start_word long, end_word long"


def _hash_runs(words: np.ndarray, start: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the `length` words from each start."""
    power, inverse = W._power_table(len(words))[:, : len(words)]
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * power)])
    return W.mix((total[start + length] - total[start]) * inverse[start])


def _anchors(found: W.Words, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(positions, rows, hashes of the next `reach` words) of all anchors of a block."""
    words, none = found.hashes, np.zeros(0, np.int64)
    if len(words) < GRAM_WORDS + WINDOW:
        return none, none, none
    grams = W.shingles(words, GRAM_WORDS)
    start = np.arange(len(grams) - WINDOW + 1)
    row = np.searchsorted(found.first, start, "right") - 1
    start = start[start + WINDOW + GRAM_WORDS - 1 <= found.first[row + 1]]
    near = np.lib.stride_tricks.sliding_window_view(grams, WINDOW)
    parts = [start[k : k + CHUNK] for k in range(0, len(start), CHUNK)]
    at = np.unique(np.concatenate([none, *(np.unique(p + near[p].argmin(axis=1)) for p in parts)]))
    row = np.searchsorted(found.first, at, "right") - 1
    whole = at + reach <= found.first[row + 1]
    at, row = at[whole], row[whole]
    return at, row, _hash_runs(words, at, reach).view(np.int64)


def _runs_around(found: W.Words, at: np.ndarray, row: np.ndarray, least: int) -> np.ndarray:
    """(suffix, before): hash of the `least` words from so many words before each anchor; 0 beyond the document."""
    out = np.zeros((len(at), WINDOW), np.uint64)
    for before in range(WINDOW):
        start = at - before
        inside = np.flatnonzero((start >= found.first[row]) & (start + least <= found.first[row + 1]))
        out[inside, before] = W.mix(_hash_runs(found.hashes, start[inside], least) + np.uint64(before))
    return out


def _counts(parts: Iterator[np.ndarray], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Keys of a task with how often each occurs, merged as far as memory allows."""
    held, size = [], 0

    def merge() -> tuple[np.ndarray, np.ndarray]:
        keys, n = (np.concatenate(x) for x in zip(*held, strict=True))
        keys, index = np.unique(keys, return_inverse=True)
        return keys, np.bincount(index, n, len(keys)).astype(np.int64)

    for keys in parts:
        held.append(np.unique(keys, return_counts=True))
        size += len(held[-1][0])
        if size > 4 * CHUNK:
            held = [merge()]
            size = len(held[0][0])
            if size > 2 * CHUNK:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in held[0]], names)
                held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in merge()], names)


def _among(keys: np.ndarray, listed: np.ndarray) -> np.ndarray:
    """Which keys are in a sorted list."""
    if not len(listed):
        return np.zeros(len(keys), bool)
    return listed[np.minimum(np.searchsorted(listed, keys), len(listed) - 1)] == keys


def _repeated_windows(rows: pa.Table, least: int) -> pa.RecordBatch:
    """Extend suffixes to the left and right: the part around each that whole runs of `least` words repeat."""
    runs = np.frombuffer(b"".join(rows["runs"].to_pylist()), np.uint64).reshape(-1, WINDOW)
    left, right = np.full((2, len(runs)), -1)
    for before in range(WINDOW):
        _, index, count = np.unique(runs[:, before], return_inverse=True, return_counts=True)
        twice = (count[index] > 1) & (runs[:, before] != 0)
        left[twice] = before
        right[twice & (right < 0)] = least - before
    hit = left >= 0
    at = rows["at"].to_numpy()[hit]
    return pa.RecordBatch.from_arrays(
        [rows["doc_id"].combine_chunks().filter(pa.array(hit)), pa.array(at - left[hit]), pa.array(at + right[hit])],
        ["doc_id", "start_word", "end_word"],
    )


def _stretches(row: np.ndarray, start: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, start, end) of what runs of equal length cover together."""
    order = np.lexsort((start, row))
    row, start = row[order], start[order]
    fresh = np.ones(len(row) + 1, bool)
    fresh[1:-1] = (row[1:] != row[:-1]) | (start[1:] > start[:-1] + length)
    return row[fresh[:-1]], start[fresh[:-1]], start[fresh[1:]] + length


def _crowded_runs(docs: DataFrame, heads: np.ndarray, least: int, reach: int, limit: int) -> DataFrame:
    """Repeated runs of `least` words around anchors whose next words are among `heads`.

    Runs are counted first. Those found more than `limit` times are known to
    every task, which reports them where they occur; the others are brought
    together by their words, so no group exceeds the limit.
    """
    sent = docs.sparkSession.sparkContext.broadcast(heads)

    def runs(batches):
        for block in W.blocks(batches):
            found = W.split(block.column("text"))
            at, row, head = _anchors(found, reach)
            busy = _among(head, sent.value)
            at, row = at[busy], row[busy]
            run = _runs_around(found, at, row, least)
            suffix, before = np.nonzero(run)
            yield block, found.first, row[suffix], at[suffix] - before, run[suffix, before]

    def count(batches):
        yield from _counts((run.view(np.int64) for *_, run in runs(batches)), ["run", "n"])

    counted = materialize(docs.mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).where("n > 1"))
    often = np.sort(counted.where(F.col("n") > limit).select("run").toArrow()["run"].to_numpy())
    shared = docs.sparkSession.sparkContext.broadcast((KeyFilter.build(counted.select("run")), often))

    def emit(batches):
        known, often = shared.value
        for block, first, row, start, run in runs(batches):
            listed = known.holds(run)
            row, start, run = row[listed], start[listed], run[listed].view(np.int64)
            start = start - first[row]
            sure = _among(run, often)
            whole, begin, end = _stretches(row[sure], start[sure], least)
            apart = W.mix(W.mix(begin) ^ whole.astype(np.uint64)).view(np.int64)  # spreads what needs no partner
            row, start = row[~sure], start[~sure]
            columns = [
                pa.array(np.concatenate([apart, run[~sure]])),
                pa.array(np.arange(len(whole) + len(row)) < len(whole)),
                block.column("doc_id").take(pa.array(np.concatenate([whole, row]))),
                pa.array(np.concatenate([begin, start])),
                pa.array(np.concatenate([end, start + least])),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["run", "sure", "doc_id", "start_word", "end_word"])

    same = F.count("*").over(Window.partitionBy("run"))
    found = docs.mapInArrow(emit, WINDOW_SCHEMA).withColumn("same", same)
    return found.where("sure OR same > 1").select("doc_id", "start_word", "end_word")


def repeated_passages(
    docs: DataFrame, least_words: int = LEAST_WORDS, crowded: int = CROWDED, together: int = MOST_TOGETHER
) -> DataFrame:
    """Every stretch of a document made of runs of `least_words` words that occur elsewhere too.

    Returns `doc_id`, `start_word`, `end_word` (counted in words from 0, end
    exclusive), one row per stretch; documents without any are not listed. A
    run that repeats inside one document counts, and so do repeated rows. Rows
    with the same `doc_id` are reported together. Null, empty and shorter texts
    have no passages. Other columns are ignored.

    Where more than one in `crowded` suffixes, or more than `together`, go on with
    the same words, whole runs are counted instead of compared in one task; the
    result is the same.
    """
    side = WINDOW - 1
    reach = least_words - side
    if reach < GRAM_WORDS:
        raise ValueError(f"least_words must be at least {side + GRAM_WORDS}")
    docs = docs.select("doc_id", "text")

    def heads(batches):
        found = (_anchors(W.split(block.column("text")), reach)[2].astype(np.int64) for block in W.blocks(batches))
        yield from _counts(found, ["head", "n"])

    repeated = materialize(docs.mapInArrow(heads, HEADS_SCHEMA).groupBy("head").agg(F.sum("n").alias("n")).where("n > 1"))
    known = KeyFilter.build(repeated.select("head"))
    limit = min(together, (repeated.agg(F.sum("n")).first()[0] or 0) // crowded)
    busy = np.sort(repeated.where(F.col("n") > limit).select("head").toArrow()["head"].to_numpy())
    shared = docs.sparkSession.sparkContext.broadcast((known, busy))

    def suffixes(batches):
        known, busy = shared.value
        for block in W.blocks(batches):
            found = W.split(block.column("text"))
            at, row, head = _anchors(found, reach)
            listed = known.holds(head) & ~_among(head, busy)
            at, row, head = at[listed], row[listed], head[listed]
            runs = _runs_around(found, at, row, least_words)
            data = pa.Array.from_buffers(pa.binary(8 * WINDOW), len(at), [None, pa.py_buffer(runs.tobytes())])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(head, pa.int64()),
                    block.column("doc_id").take(pa.array(row)),
                    pa.array(at - found.first[row]),
                    data.cast(pa.binary()),
                ],
                ["head", "doc_id", "at", "runs"],
            )

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rest = rows if rest is None else pa.concat_tables([rest, rows])
            if rest.num_rows < 50_000:
                continue
            head = rest["head"].to_numpy()
            cut = int(np.searchsorted(head, head[-1]))  # the last group may go on in the next batch
            if cut:
                yield _repeated_windows(rest.slice(0, cut), least_words)
                rest = rest.slice(cut)
        if rest is not None and rest.num_rows:
            yield _repeated_windows(rest, least_words)

    sorted_suffixes = docs.mapInArrow(suffixes, SUFFIX_SCHEMA).repartition("head").sortWithinPartitions("head")
    spans = sorted_suffixes.mapInArrow(extend, "doc_id long, start_word long, end_word long")
    if len(busy):
        spans = spans.union(_crowded_runs(docs, busy, least_words, reach, limit))
    before = Window.partitionBy("doc_id").orderBy("start_word", "end_word")
    reached = F.max("end_word").over(before.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.when(F.col("start_word") <= reached, 0).otherwise(1)
    stretches = spans.withColumn("fresh", fresh).withColumn("stretch", F.sum("fresh").over(before))
    return (
        stretches.groupBy("doc_id", "stretch")
        .agg(F.min("start_word").alias("start_word"), F.max("end_word").alias("end_word"))
        .drop("stretch")
    )
