"""Finding known passages in texts: q-gram filtering over diagonal bands and banded alignment.

A passage with at most e edits still shares `length - q + 1 - q * e` of its
q-grams with the text, all on nearby diagonals (text position minus passage
position). Counting shared q-grams per overlapping band of diagonals therefore
leaves only regions that can meet the edit budget; those are aligned.

Texts are compared as UTF-8 bytes, with A-Z as a-z and each white-space byte
as a space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlens.llm import words as W

Q = 12
PIECE_BYTES = 1000  # longer passages are looked for in pieces of this length
BLOCK_BYTES = 4 << 20  # passages searched for in one pass over the documents
BAND = 128

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[9:14] = 32


def plain(data: np.ndarray | bytes) -> np.ndarray:
    return _PLAIN[np.frombuffer(data, np.uint8) if isinstance(data, bytes) else data]


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the Q bytes from each position on."""
    n = len(data) - Q + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    data = np.ascontiguousarray(data)
    head = np.ndarray(n, "<u8", data, 0, (1,)) * np.uint64(0x9E3779B97F4A7C15)
    tail = np.ndarray(n, "<u4", data, 8, (1,)).astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    return (head ^ (head >> np.uint64(29)) ^ tail) * np.uint64(0x94D049BB133111EB)


def align(piece: np.ndarray, region: np.ndarray) -> tuple[int, int]:
    """(fewest edits that turn `piece` into some part of `region`, end of that part)."""
    steps = np.arange(len(region) + 1)
    cost = np.zeros(len(region) + 1, np.int64)
    for i, letter in enumerate(piece, 1):
        down = cost + 1
        down[1:] = np.minimum(down[1:], cost[:-1] + (region != letter))
        down[0] = i
        cost = np.minimum.accumulate(down - steps) + steps
    end = int(cost.argmin())
    return int(cost[end]), end


@dataclass
class Passages:
    """Pieces of passages with an index of their q-grams. Built once per pass, sent to every task."""

    ids: np.ndarray
    pieces: list[np.ndarray]
    budget: np.ndarray
    grams: np.ndarray
    first: np.ndarray
    owner: np.ndarray
    offset: np.ndarray
    filled: np.ndarray

    @classmethod
    def build(cls, items: list[tuple[int, bytes]], edit_percent: int) -> Passages:
        ids, pieces = [], []
        for item, text in items:
            data = plain(text)
            parts = max(1, -(-len(data) // PIECE_BYTES))
            for part in np.array_split(data, parts):
                if len(part) >= Q:
                    ids.append(item)
                    pieces.append(part)
        size = np.array([len(p) for p in pieces], np.int64)
        hashes = [gram_hashes(p) for p in pieces]
        every = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        order = np.argsort(every, kind="stable")
        grams, first = np.unique(every[order], return_index=True)
        filled = np.zeros(1 << 22, bool)
        filled[grams >> np.uint64(42)] = True
        count = np.array([len(h) for h in hashes], np.int64)
        owner = np.repeat(np.arange(len(pieces)), count)[order]
        offset = np.concatenate([np.arange(n) for n in count] or [np.zeros(0, np.int64)])[order]
        budget = np.minimum(size * edit_percent // 100, (size - Q) // Q)
        return cls(np.array(ids, np.int64), pieces, budget, grams, np.append(first, len(order)), owner, offset, filled)

    def candidates(self, data: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """(row, piece, band) of each region that shares enough q-grams with a piece."""
        keys = gram_hashes(data)
        at = np.flatnonzero(self.filled[keys >> np.uint64(42)])
        if not len(at) or not len(self.grams):
            return np.zeros((0, 3), np.int64)
        index = np.minimum(np.searchsorted(self.grams, keys[at]), len(self.grams) - 1)
        row = np.searchsorted(rows, at, "right") - 1
        real = (self.grams[index] == keys[at]) & (at + Q <= rows[row + 1])
        at, index, row = at[real], index[real], row[real]
        times = self.first[index + 1] - self.first[index]
        which = np.repeat(self.first[index] - np.cumsum(times) + times, times) + np.arange(times.sum())
        piece = self.owner[which]
        diagonal = np.repeat(at - rows[row], times) - self.offset[which] + PIECE_BYTES
        bands = (len(data) + 2 * PIECE_BYTES) // (BAND // 2) + 2
        key = (np.repeat(row, times) * len(self.pieces) + piece) * bands + diagonal // (BAND // 2)
        key, count = np.unique(np.concatenate([key, key - (diagonal >= BAND // 2)]), return_counts=True)
        piece = key // bands % len(self.pieces)
        size = np.array([len(p) for p in self.pieces])[piece]
        enough = count >= size - Q + 1 - Q * self.budget[piece]
        key = key[enough]
        return np.stack([key // bands // len(self.pieces), piece[enough], key % bands], 1)

    def find(self, texts: pa.Array) -> list[tuple[int, int, int, int, int]]:
        """(row, passage id, start, end, edits) of each passage in a block; positions in bytes."""
        offsets, data = W.text_bytes(texts)
        data, rows = plain(data[offsets[0] : offsets[-1]]), offsets - offsets[0]
        found = set()
        for row, number, band in self.candidates(data, rows):
            piece, edits = self.pieces[number], int(self.budget[number])
            text = data[rows[row] : rows[row + 1]]
            low = max(0, band * (BAND // 2) - PIECE_BYTES - edits)
            region = text[low : max(0, band * (BAND // 2) - PIECE_BYTES + BAND + len(piece) + edits)]
            start = region.tobytes().find(piece.tobytes())
            end, distance = start + len(piece), 0
            if start < 0:
                distance, end = align(piece, region)
                if distance > edits:
                    continue
                start = end - align(piece[::-1], region[:end][::-1])[1]
            found.add((int(row), int(self.ids[number]), int(low + start), int(low + end), distance))
        return sorted(found)


def passage_blocks(passages: DataFrame, edit_percent: int, key: str = "item_id") -> Iterator[Passages]:
    """The passages in indexes of bounded size, however many there are. At least one, perhaps empty."""
    held, size, any_sent = [], 0, False
    rows = passages.where("text IS NOT NULL").select(F.col(key).cast("long"), F.encode("text", "UTF-8"))
    for item, text in rows.toLocalIterator():
        held.append((-1 if item is None else item, bytes(text)))
        size += len(text)
        if size >= BLOCK_BYTES:
            yield Passages.build(held, edit_percent)
            held, size, any_sent = [], 0, True
    if held or not any_sent:
        yield Passages.build(held, edit_percent)


def find_leaks(docs: DataFrame, benchmark: DataFrame, edit_percent: int = 5) -> DataFrame:
    """Every place where a document holds a benchmark passage with at most `edit_percent` % of its bytes edited.

    Returns `doc_id`, `item_id`, `start_byte`, `end_byte` (in the UTF-8 text)
    and `edits`; clean documents are not listed. Repeated rows are reported
    each. Passages over 1,000 bytes are looked for in equal pieces. Null texts
    hold nothing; passages under 12 bytes are too short to tell and are not
    looked for; a null `item_id` is given as -1. Other columns are ignored. The
    benchmark is read in blocks of 4 MB, each searched for in one pass.
    """
    docs = docs.select("doc_id", "text")
    results = []
    for block in passage_blocks(benchmark, edit_percent):
        index = docs.sparkSession.sparkContext.broadcast(block)

        def search(batches, index=index):
            for part in W.blocks(batches):
                hits = np.array(index.value.find(part.column("text")), np.int64).reshape(-1, 5)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(hits[:, 0])), *(pa.array(c) for c in hits[:, 1:].T)],
                    ["doc_id", "item_id", "start_byte", "end_byte", "edits"],
                )

        results.append(
            docs.mapInArrow(search, "doc_id long, item_id long, start_byte long, end_byte long, edits long")
        )
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out


def without_leaks(docs: DataFrame, benchmark: DataFrame, edit_percent: int = 5) -> DataFrame:
    """The rows of `docs` whose text holds no benchmark passage, by the rule of `find_leaks`; all columns stay."""
    for block in passage_blocks(benchmark, edit_percent):
        index = docs.sparkSession.sparkContext.broadcast(block)

        def clean(batches, index=index):
            for part in W.blocks(batches):
                keep = np.ones(part.num_rows, bool)
                keep[[hit[0] for hit in index.value.find(part.column("text"))]] = False
                yield part.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
