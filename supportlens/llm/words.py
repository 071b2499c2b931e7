"""Words of Arrow text columns as 64-bit hashes, computed for whole blocks of texts at once.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z. Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
STEM_BYTES = 5

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers = np.ones((2, 1), np.uint64)


def _power_table(n: int) -> np.ndarray:
    """Powers of the hash base and of its inverse modulo 2**64, for at least n positions."""
    global _powers
    if _powers.shape[1] < n:
        steps = np.empty((2, n), np.uint64)
        steps[:, 0] = 1
        steps[0, 1:] = _BASE
        steps[1, 1:] = _INVERSE
        _powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _powers


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, bytes) of a string column without copying it; row i is bytes[offsets[i]:offsets[i + 1]]."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    rows = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    return rows.astype(np.int64), np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most BLOCK_BYTES of text; a longer text comes alone, whole.

    At the end Arrow and the C library give back the memory they keep for later
    use, as a worker may next run a job that needs it elsewhere.
    """
    for batch in batches:
        offsets, _ = text_bytes(batch.column(text))
        at = 0
        while at < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[at] + BLOCK_BYTES, "right")) - 1
            end = min(max(end, at + 1), batch.num_rows)
            yield batch.slice(at, end - at)
            at = end
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


@dataclass
class Words:
    """Words of a block: their hashes in order, and where each row's words begin (one more entry at the end).

    `stems` has the hashes of the words' first STEM_BYTES bytes.
    """

    hashes: np.ndarray
    first: np.ndarray
    stems: np.ndarray

    def row(self, i: int) -> np.ndarray:
        return self.hashes[self.first[i] : self.first[i + 1]]


def join(parts: list[Words]) -> Words:
    """The words of several blocks as those of one."""
    before = np.cumsum([0, *(len(p.hashes) for p in parts)])
    first = [p.first[:-1] + n for p, n in zip(parts, before, strict=False)]
    return Words(np.concatenate([p.hashes for p in parts]), np.append(np.concatenate(first), before[-1]), np.concatenate([p.stems for p in parts]))


def split(column: pa.Array) -> Words:
    offsets, data = text_bytes(column)
    base = offsets[0]
    raw = _LOWER[data[base : offsets[-1]]]
    offsets = offsets - base
    if not len(raw):
        none = np.zeros(0, np.uint64)
        return Words(none, np.zeros(len(offsets), np.int64), none)
    inside = ~_SPACE[raw]
    fresh = np.ones(len(raw) + 1, bool)  # a word cannot go on from the byte before
    fresh[1:-1] = ~inside[:-1]
    last = np.ones(len(raw) + 1, bool)
    last[1:-1] = ~inside[1:]
    fresh[offsets] = last[offsets] = True
    starts = np.flatnonzero(inside & fresh[:-1])
    ends = np.flatnonzero(inside & last[1:]) + 1
    power, inverse = _power_table(len(raw))[:, : len(raw)]
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_CODES[raw] * power, out=total[1:])
    scale, start = inverse[starts], total[starts]
    stems = (total[np.minimum(ends, starts + STEM_BYTES)] - start) * scale
    return Words(mix((total[ends] - start) * scale), np.searchsorted(starts, offsets), ~mix(stems))


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of `width` words; of the whole sequence when it is shorter, nothing without words."""
    n = len(words)
    if n == 0:
        return words
    span = min(width, n)
    out = np.full(n - span + 1, span, np.uint64)
    for k in range(span):
        out = out * np.uint64(_BASE) + words[k : n - span + 1 + k]
    return mix(out)
