"""License notices and license texts in documents, whole or in part, with edits.

Templates are cut into pieces. Pieces of notices and short texts are looked
for by counting: a match with at most e edits keeps `length - 2 - 3 * e` of the
piece's three-byte runs, so only windows with that many are aligned and no
match is missed. Long texts are looked for as passages. Pieces found one after
the other make up one span of their template.
"""

from __future__ import annotations

from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from supportlens.llm import words as W
from supportlens.llm.passages import Passages, align, plain

STEP = 8  # bytes from one counted window to the next
SHORT_BYTES = 2_000  # templates up to this length are looked for by counting
SHORT_PIECE, LONG_PIECE = 110, 200  # most bytes of a piece
LONG_EDITS = 6  # most percent of a piece of a long text that may be edited
TOGETHER = 4_096  # windows aligned at once

_CC = "This work is licensed under a Creative Commons {} International License"
_GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
    "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
# Notices by which texts state their license.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("BSD", "Licensed under the BSD License"),
    ("ISC", "Licensed under the ISC License"),
    ("Unlicense", "Released into the public domain under the Unlicense"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("LGPL-2.1", "licensed under the GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "licensed under the GNU Affero General Public License, version 3"),
    ("GPL-2.0", _GNU.format("General Public License", 2)),
    ("GPL-3.0", _GNU.format("General Public License", 3)),
    ("LGPL-2.1", _GNU.format("Lesser General Public License", 2.1)),
    ("LGPL-3.0", _GNU.format("Lesser General Public License", 3)),
    ("AGPL-3.0", _GNU.format("Affero General Public License", 3)),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC0-1.0", "Licensed under CC0 1.0"),
    *((f"CC-{kind}-4.0", f"Licensed under CC {kind} 4.0") for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")),
    ("CC-BY-4.0", _CC.format("Attribution 4.0")),
    ("CC-BY-SA-4.0", _CC.format("Attribution-ShareAlike 4.0")),
    ("CC-BY-NC-4.0", _CC.format("Attribution-NonCommercial 4.0")),
    ("CC-BY-ND-4.0", _CC.format("Attribution-NoDerivatives 4.0")),
    ("CC-BY-NC-SA-4.0", _CC.format("Attribution-NonCommercial-ShareAlike 4.0")),
    ("CC-BY-NC-ND-4.0", _CC.format("Attribution-NonCommercial-NoDerivatives 4.0")),
    ("all-rights-reserved", "All rights reserved."),
]


def known_templates() -> list[tuple[str, str]]:
    """(license, template): the notices and, named with `-text`, the whole texts in `license_texts`."""
    files = sorted(resources.files(__package__).joinpath("license_texts").iterdir(), key=lambda f: f.name)
    return NOTICES + [(f.name.removesuffix(".txt") + "-text", f.read_text("utf-8")) for f in files if f.name.endswith(".txt")]


def _squeeze(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(plain bytes with one space for each run of them, where rows begin, place of each byte in `data`)."""
    data = plain(data)
    keep = data != 32
    keep[1:] |= keep[:-1].copy()
    keep[rows[:-1][rows[:-1] < len(data)]] = True
    places = np.flatnonzero(keep)
    return data[places], np.searchsorted(places, rows), places


def _codes(data: np.ndarray) -> np.ndarray:
    """A number under 2**15 for the three bytes from each position on; equal bytes have equal numbers."""
    low = (data & 31).astype(np.int64)
    return (low[:-2] << 10) | (low[1:-1] << 5) | low[2:] if len(data) > 2 else low[:0]


def _sharing(codes: np.ndarray, piece: np.ndarray, most: int, windows: np.ndarray, reach: int) -> np.ndarray:
    """The windows that share enough three-byte runs with the piece when each counts as often as the piece has it."""
    kinds, times = np.unique(_codes(piece), return_counts=True)
    number = np.full(1 << 15, len(kinds))
    number[kinds] = np.arange(len(kinds))
    kept = []
    for some in range(0, len(windows), TOGETHER):
        start = windows[some : some + TOGETHER]
        found = number[codes[np.minimum(start[:, None] + np.arange(reach), len(codes) - 1)]]
        found += np.arange(len(start))[:, None] * (len(kinds) + 1)
        count = np.bincount(found.ravel(), minlength=len(start) * (len(kinds) + 1)).reshape(len(start), -1)
        kept.append(start[np.minimum(count[:, :-1], times).sum(axis=1) >= len(piece) - 2 - 3 * most])
    return np.concatenate(kept)


def _fewest_edits(piece: np.ndarray, regions: np.ndarray, free: int) -> tuple[np.ndarray, np.ndarray]:
    """Per column of `regions`, (fewest edits to a part that begins in the first `free` places, its end)."""
    steps = np.arange(len(regions) + 1, dtype=np.int16)[:, None]
    cost = np.maximum(steps - (free - 1), 0) + np.zeros((1, regions.shape[1]), np.int16)
    for i, letter in enumerate(piece, 1):
        down = cost + np.int16(1)
        np.minimum(down[1:], cost[:-1] + (regions != letter), out=down[1:])
        down[0] = i
        cost = np.minimum.accumulate(down - steps, axis=0) + steps
    end = cost.argmin(axis=0)
    return cost[end, np.arange(len(end))], end


class Pieces:
    """Pieces of short templates, found wherever at most their number of edits apart."""

    def __init__(self, pieces: dict[int, np.ndarray], least_percent: int):
        self.pieces = [(k, p, len(p) * (100 - least_percent) // 100) for k, p in pieces.items()]
        self.tables = np.zeros((-(-len(pieces) // 8), 1 << 15), np.uint8)
        for at, (_, piece, _) in enumerate(self.pieces):
            self.tables[at // 8, _codes(piece)] |= 1 << at % 8

    def find(self, data: np.ndarray, rows: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        """(row, piece, start, end, edits) of each match; positions in `data`."""
        codes, out = _codes(data), []
        for at, (number, piece, most) in enumerate(self.pieces):
            if at % 8 == 0:
                shared = self.tables[at // 8][codes]
            count = np.bitwise_count(np.packbits(shared & np.uint8(1 << at % 8)))
            wide = (len(piece) + most) // STEP + 2
            total = np.concatenate([[0], np.cumsum(count, dtype=np.int32), np.zeros(wide, np.int32)])
            total[len(count) + 1 :] = total[len(count)]
            windows = np.flatnonzero(total[wide:] - total[:-wide] >= len(piece) - 2 - 3 * most) * STEP
            windows = windows[windows < len(data)]
            if len(windows):
                windows = _sharing(codes, piece, most, windows, wide * STEP)
            if len(windows):
                out += self._matches(data, rows, number, piece, most, windows, wide * STEP + 2)
        return out

    def _matches(self, data, rows, number, piece, most, windows, reach):
        first = np.searchsorted(rows, windows, "right") - 1
        times = np.searchsorted(rows, np.minimum(windows + STEP, len(data)) - 1, "right") - first
        windows = np.repeat(windows, times)
        row = np.repeat(first - np.cumsum(times) + times, times) + np.arange(len(windows))
        near = []
        for some in range(0, len(windows), TOGETHER):
            start, own = windows[some : some + TOGETHER], row[some : some + TOGETHER]
            place = start + np.arange(reach)[:, None]
            inside = (place >= rows[own]) & (place < rows[own + 1])
            regions = np.where(inside, data[np.minimum(place, len(data) - 1)], 255)  # no byte of UTF-8
            edits, end = _fewest_edits(piece, regions, STEP)
            near += [(int(edits[k]), int(start[k] + end[k]), int(own[k])) for k in np.flatnonzero(edits <= most)]
        found = []
        for edits, end, own in sorted(set(near)):
            low = max(int(rows[own]), end - len(piece) - most)
            start = end - int(_fewest_edits(piece[::-1], data[low:end][::-1, None], 1)[1][0])
            if not any(start < e and s < end for _, _, s, e, _ in found):
                found.append((own, number, start, end, edits))
        return found


def _spans(hits: list[tuple[int, int, int, int]], owner: list[tuple[int, int, int]], sizes: list[int]) -> list[tuple[int, int, int, float]]:
    """(template, start, end, coverage) from the (start, end, piece, edits) found in one text.

    Where several templates match the same place, those with the most matching
    bytes are given, of these the ones with the fewest edits.
    """
    chains: list[list[int]] = []  # template, start, end, next place in the template, matching bytes, edits
    latest: dict[int, list[list[int]]] = {}
    single: dict[int, list[tuple[int, int, int, int]]] = {}
    for hit in sorted(hits, key=lambda h: (h[3], h)):  # of overlapping matches of a piece the closest one
        if not any(hit[0] < end and start < hit[1] for start, end, *_ in single.get(hit[2], [])):
            single.setdefault(hit[2], []).append(hit)
    for start, end, piece, edits in sorted(h for found in single.values() for h in found):
        template, offset, size = owner[piece]
        fits = [
            (c[4], k) for k, c in enumerate(latest.get(template, []))
            if c[3] <= offset and abs(start - c[2] - offset + c[3]) <= LONG_PIECE and start >= c[2] - edits
        ]
        if fits:
            chain = latest[template][max(fits)[1]]
            chain[2:] = end, offset + size, chain[4] + size - edits, chain[5] + edits
        else:
            chains.append([template, start, end, offset + size, size - edits, edits])
            latest[template] = [*latest.get(template, [])[-7:], chains[-1]]
    kept: list[list[int]] = []
    for c in sorted(chains, key=lambda c: (-c[4], c[5])):
        same = lambda k, c=c: 2 * (min(k[2], c[2]) - max(k[1], c[1])) > min(k[2] - k[1], c[2] - c[1])
        if not any(same(k) and (k[4:] != c[4:]) for k in kept):
            kept.append(c)
    return [(c[0], c[1], c[2], c[4] / sizes[c[0]]) for c in kept]


def license_spans(docs: DataFrame, templates: list[tuple[str, str]] | None = None, least_percent: int = 80) -> DataFrame:
    """Every stretch of a text that matches a license notice or text, or a part of a license text.

    Returns `doc_id`, `license`, `start_byte`, `end_byte` (in the UTF-8 text)
    and `coverage` (0 to 1, the share of the whole template that is there
    without an edit). A template up to 110 bytes is found wherever at least
    `least_percent` % of it need no edit, and so is each such piece of one up to
    2,000 bytes; pieces of longer ones (200 bytes) may have 6 % of edits.
    Documents without a match are not listed; null and empty texts have none;
    repeated rows are reported each. Case and white space do not matter. Other
    columns are ignored.
    """
    templates = known_templates() if templates is None else templates
    names, sizes, owner, short, long = [t[0] for t in templates], [], [], {}, []
    for number, (_, text) in enumerate(templates):
        raw = np.frombuffer(" ".join(text.split()).encode(), np.uint8)
        sizes.append(len(raw))
        brief = len(raw) <= SHORT_BYTES
        at = 0
        for part in np.array_split(plain(raw), max(1, -(-len(raw) // (SHORT_PIECE if brief else LONG_PIECE)))):
            if brief and len(part):
                short[len(owner)] = part
            elif len(part):
                long.append((len(owner), part.tobytes()))
            owner.append((number, at, len(part)))
            at += len(part)
    sent = docs.sparkSession.sparkContext.broadcast((Pieces(short, least_percent), Passages.build(long, LONG_EDITS)))

    def search(batches):
        pieces, passages = sent.value
        for block in W.blocks(batches):
            offsets, data = W.text_bytes(block.column("text"))
            data, rows, places = _squeeze(data[offsets[0] : offsets[-1]], offsets - offsets[0])
            texts = pa.LargeStringArray.from_buffers(len(rows) - 1, pa.py_buffer(rows.astype(np.int64)), pa.py_buffer(data))
            by_row: dict[int, list] = {}
            for row, piece, start, end, edits in pieces.find(data, rows):
                by_row.setdefault(row, []).append((start, end, piece, edits))
            for row, piece, start, end, edits in passages.find(texts):
                by_row.setdefault(row, []).append((int(rows[row]) + start, int(rows[row]) + end, piece, edits))
            hits = sorted(
                (row, names[t], int(places[start] - offsets[row] + offsets[0]), int(places[end - 1] + 1 - offsets[row] + offsets[0]), share)
                for row, found in by_row.items() for t, start, end, share in _spans(found, owner, sizes)
            )
            columns = list(zip(*hits, strict=True)) or [()] * 5
            kinds = pa.string(), pa.int64(), pa.int64(), pa.float64()
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id").take(pa.array(columns[0], pa.int64())), *(pa.array(c, k) for c, k in zip(columns[1:], kinds, strict=True))],
                ["doc_id", "license", "start_byte", "end_byte", "coverage"],
            )

    schema = "doc_id long, license string, start_byte long, end_byte long, coverage double"
    return docs.select("doc_id", "text").mapInArrow(search, schema)
