"""Documents packed into as few token sequences of fixed length as can be found.

Only lengths matter for packing, and there are no more of them than tokens in a
sequence, so the search works on how many pieces have each length, whatever the
size of the corpus. It starts from best-fit packing. Unless that meets a lower
bound, bin completion looks for better: fill up around the largest piece left,
trying only fillings that no exchange improves and leaving off once more is
wasted than a better packing could afford. Spark then numbers the pieces by
length and each looks its place up.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from supportlens.llm.bpe import read_tokenizer
from supportlens.llm.words import blocks
from supportlens.operators.curation import number_rows
from supportlens.workspace import materialize

LENGTH = 4096
STEPS = 1_000_000  # steps of the search before it settles for the best packing found, about two seconds
KEPT_WORDS = 1_000_000  # distinct words a Python worker remembers

Packing = list[tuple[tuple[int, ...], int]]  # lengths that share a sequence, and how many sequences are filled so


# Encoding ----------------------------------------------------------------------------------------

# Words of these letters and signs only are the same after Unicode normalization.
_PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
_PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")


class WordIds(dict):
    """Little-endian 32-bit ids of each word, by its UTF-8 bytes; for vocabularies that drop white space."""

    def __init__(self, tokenizer: str):
        super().__init__()
        self.codec = Tokenizer.from_str(tokenizer)
        self.codec.no_truncation()
        self.codec.no_padding()
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = iter(range(256, 512))
        self.letters = [chr(b) if b in plain else chr(next(others)) for b in range(256)]

    def __missing__(self, key: bytes) -> bytes:
        word = key.decode()
        if _PLAIN.fullmatch(word) and "<|" not in word:
            parts = _PARTS.findall(word.lower())
            ids = [t.id for p in parts for t in self.codec.model.tokenize("".join([self.letters[b] for b in p.encode()]))]
        else:
            ids = self.codec.encode(word, add_special_tokens=False).ids
        value = np.array(ids, "<u4").tobytes()
        if len(self) < KEPT_WORDS:
            self[key] = value
        return value

    def encode(self, text: str | None) -> bytes:
        return b"".join([self[w] for w in (text or "").encode().split()])


@lru_cache(maxsize=1)
def encoder(tokenizer: str) -> WordIds:
    """The encoder of a Python worker; its later tasks find the words that earlier ones met."""
    return WordIds(tokenizer)


def cut_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 1, length: int = LENGTH) -> DataFrame:
    """Encode all texts and cut those of more than `length` ids; returns the stored pieces.

    Each document ends with `end_id`; a null or empty text is that id alone.
    Columns: `doc_id`, `piece` (from 0), `start` (the document's ids before it),
    `length`, `ids_crc32` and `ids` (little-endian 32-bit). Other columns are ignored.
    """
    tokenizer = read_tokenizer(tokenizer_path)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer)
        for block in blocks(batches):
            rows = []
            for doc, text in zip(block.column("doc_id").to_pylist(), block.column("text").to_pylist(), strict=True):
                ids = words.encode(text) + end
                for k, at in enumerate(range(0, len(ids), 4 * length)):
                    own = ids[at : at + 4 * length]
                    rows.append((doc, k, at // 4, len(own) // 4, zlib.crc32(own), own))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names)

    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
    return materialize(docs.select("doc_id", "text").mapInArrow(cut, schema), "pieces")


# Search ------------------------------------------------------------------------------------------


def least_sequences(counts: Counter[int], size: int) -> int:
    """A lower bound: long pieces need a sequence each, and what is left beside them holds only so much."""
    number = np.zeros(size + 1, np.int64)
    number[list(counts)] = list(counts.values())
    tokens = number * np.arange(size + 1)
    upto = lambda x, k: int(x[: k + 1].sum())
    best = -(-upto(tokens, size) // size)
    for k in range(1, size // 2 + 1):
        if number[k]:
            long = upto(number, size) - upto(number, size - k)
            middle = upto(number, size - k) - upto(number, size // 2)
            free = middle * size - (upto(tokens, size - k) - upto(tokens, size // 2))
            small = upto(tokens, size // 2) - upto(tokens, k - 1)
            best = max(best, long + middle + max(0, -(-(small - free) // size)))
    return best


def best_fit(counts: Counter[int], size: int) -> Packing:
    """Longest pieces first, each to the sequence with the least room that still holds it; like sequences together."""
    rooms: list[int] = []  # sorted
    held: dict[int, Packing] = {}

    def put(room: int, lengths: tuple[int, ...], many: int) -> None:
        if room not in held:
            held[room] = []
            insort(rooms, room)
        held[room].append((lengths, many))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                fit = size // length
                if left >= fit:
                    put(size - fit * length, (length,) * fit, left // fit)
                if left % fit:
                    put(size - left % fit * length, (length,) * (left % fit), 1)
                break
            room = rooms[at]
            lengths, many = held[room].pop()
            if not held[room]:
                del held[room], rooms[at]
            fit = min(room // length, left)
            used = min(many, left // fit)
            if many > used:
                put(room, lengths, many - used)
            put(room - fit * length, (*lengths, *[length] * fit), used)
            left -= used * fit
    return [group for groups in held.values() for group in groups]


class Left:
    """Pieces not packed yet: how many have each length, and the lengths in order."""

    def __init__(self, counts: Counter[int], steps: int):
        self.counts = Counter({length: n for length, n in counts.items() if n})
        self.lengths = sorted(self.counts)
        self.steps = steps  # that the search may still take

    def take(self, sequence: tuple[int, ...], many: int) -> None:
        for length in sequence:
            self.counts[length] -= many
            if not self.counts[length]:
                del self.counts[length], self.lengths[bisect_left(self.lengths, length)]

    def put_back(self, sequence: tuple[int, ...], many: int) -> None:
        for length in sequence:
            if length not in self.counts:
                insort(self.lengths, length)
            self.counts[length] += many

    def any_between(self, low: int, high: int, used: Counter[int]) -> bool:
        """Whether a piece of low..high tokens is left beside those in use."""
        at = slice(bisect_left(self.lengths, low), bisect_right(self.lengths, high))
        return any(self.counts[x] > used[x] for x in self.lengths[at])

    def improvable(self, sequence: list[int], free: int) -> bool:
        """Whether a longer piece could replace one or two beside the first.

        Those could then go where the longer piece would have gone, so a packing
        with `sequence` is no better than one with the exchange.
        """
        used = Counter(sequence)
        beside = sorted(set(sequence[1:]))
        if any(self.any_between(a + 1, a + free, used) for a in beside):
            return True
        inner = Counter(sequence[1:])
        pairs = {a + b for i, a in enumerate(beside) for b in beside[: i + 1] if a != b or inner[a] > 1}
        return any(self.any_between(p, p + free, used) for p in pairs)

    def fillings(self, size: int, waste: int) -> Iterator[tuple[int, ...]]:
        """Sequences around the longest piece that waste at most `waste` and cannot be improved, longest pieces first.

        What is left may change between two of them if it is restored before the next.
        """
        sequence, used = [self.lengths[-1]], Counter(self.lengths[-1:])
        free = size - sequence[0]
        tries = [bisect_right(self.lengths, free) - 1]  # the next length to try after each piece
        while tries and self.steps:
            self.steps -= 1
            if tries[-1] >= 0:
                at, length = tries[-1], self.lengths[tries[-1]]
                tries[-1] -= 1
                if self.counts[length] > used[length]:
                    sequence.append(length)
                    used[length] += 1
                    free -= length
                    tries.append(min(at, bisect_right(self.lengths, free) - 1))
                continue
            if free <= waste and not self.improvable(sequence, free):
                yield tuple(sequence)
            tries.pop()
            last = sequence.pop()
            used[last] -= 1
            free += last


def complete(counts: Counter[int], size: int = LENGTH, steps: int = STEPS) -> Packing:
    """Pack pieces, given as a number for each length, into few sequences of `size`.

    The result has the fewest sequences possible if the search ends within
    `steps`, else the fewest that were found.
    """
    best = best_fit(counts, size)
    fewest, least = sum(n for _, n in best), least_sequences(counts, size)
    total = sum(length * n for length, n in counts.items())
    left, done, wasted = Left(counts, steps), [], 0

    def spare() -> int:
        """What may still be wasted if the packing is to have fewer sequences than the best so far."""
        return (fewest - 1) * size - total - wasted

    def choices() -> Iterator[tuple[tuple[int, ...], int]]:
        """Each filling for as many sequences as there are pieces, then for one."""
        for sequence in left.fillings(size, spare()) if left.lengths else ():
            many = min(left.counts[x] // n for x, n in Counter(sequence).items())
            yield from {many: (sequence, many), 1: (sequence, 1)}.values()

    open_choices = [choices()]
    while open_choices and fewest > least and left.steps:
        chosen = next(open_choices[-1], None) if spare() >= 0 else None
        if chosen is None:
            open_choices.pop()
            if done:
                sequence, many = done.pop()
                left.put_back(sequence, many)
                wasted -= many * (size - sum(sequence))
            continue
        sequence, many = chosen
        left.take(sequence, many)
        done.append(chosen)
        wasted += many * (size - sum(sequence))
        if not left.lengths and sum(n for _, n in done) < fewest:
            best = list(done)
            fewest = sum(n for _, n in best)
        open_choices.append(choices())
    return best


# Placing -----------------------------------------------------------------------------------------


def _slots(packing: Packing) -> tuple[np.ndarray, ...]:
    """Where pieces numbered by length, shortest first, go.

    Runs of numbers: the first of each run, the first sequence it goes to, how
    many sequences are filled alike, the place in them, and the length.
    """
    runs, first_sequence = [], 0
    for lengths, many in packing:
        offset = 0
        for length in lengths:
            runs.append((length, first_sequence, many, offset))
            offset += length
        first_sequence += many
    runs = np.array(sorted(runs), np.int64).reshape(-1, 4)
    ends = np.cumsum(runs[:, 2])
    return ends - runs[:, 2], runs[:, 1], runs[:, 3]


def place(pieces: DataFrame, size: int = LENGTH, steps: int = STEPS) -> DataFrame:
    """`pieces` without their ids, plus `sequence_id` and `offset`, so that no sequence holds more than `size` ids.

    Pieces lie side by side from offset 0. `pieces` needs `doc_id`, `piece` and a
    `length` of 1 to `size`; other columns stay. An empty table gives an empty one.
    """
    counts = Counter(dict(map(tuple, pieces.groupBy("length").count().collect())))
    slots = pieces.sparkSession.sparkContext.broadcast(_slots(complete(counts, size, steps)))
    # The last key spreads repeated rows over partitions.
    keys = [F.col("length"), F.col("doc_id"), F.col("piece"), F.col("__tie")]
    rows = pieces.drop("ids").withColumn("__tie", F.monotonically_increasing_id())
    numbered = number_rows(rows, keys, "sequence_id").drop("__tie").withColumn("offset", F.lit(0).cast("long"))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, sequence, offset = slots.value
        for batch in batches:
            number = batch.column("sequence_id").to_numpy() - 1
            run = np.searchsorted(first, number, "right") - 1
            batch = batch.set_column(batch.schema.get_field_index("sequence_id"), "sequence_id", pa.array(sequence[run] + number - first[run]))
            yield batch.set_column(batch.schema.get_field_index("offset"), "offset", pa.array(offset[run]))

    return numbered.mapInArrow(look_up, numbered.schema).select(*(c for c in pieces.columns if c != "ids"), "sequence_id", "offset")


def sequences(pieces: DataFrame, placed: DataFrame) -> DataFrame:
    """(sequence_id, ids, starts): the packed ids of each sequence, and where its pieces begin.

    `pieces` are those of `cut_documents`, with every `doc_id` once and not null.
    """
    whole = placed.select("doc_id", "piece", "sequence_id", "offset").join(pieces.select("doc_id", "piece", "ids"), ["doc_id", "piece"])
    held = whole.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("held"))
    joined = F.aggregate("held", F.lit(b""), lambda done, x: F.concat(done, x["ids"]))
    return held.select("sequence_id", joined.alias("ids"), F.col("held.offset").alias("starts"))
