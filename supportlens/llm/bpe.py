"""Byte-level BPE over whole corpora, with each common word encoded once.

Texts are cut before single spaces and line breaks, where a byte-level BPE
with the usual split pattern always starts a new token, so the pieces encode
on their own and their ids join up to those of the whole text.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from supportlens.llm.words import blocks, text_bytes
from supportlens.workspace import materialize

TABLE_WORDS = 100_000  # most words sent to every task with their ids; others are encoded where they occur
KEPT_WORDS = 250_000  # further words a task remembers
TOGETHER = 1_000  # new words encoded in one go
COUNTED_WORDS = 300_000  # distinct words a task counts before it sends them on

_DOUBLE_SPACE = re.compile(r"\s\s")
_CUT = re.compile(r"(?<!\s)(?=[ \n])")
_LETTERS = re.compile(r" [A-Za-zÀ-ÖØ-öø-ÿ]+")
_LETTER_BYTES = re.compile(rb" ?(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+")  # the same in UTF-8, with or without the space
_WIDE_SPACES = np.array([int.from_bytes(c.encode()) for c in map(chr, range(128, 1 << 16)) if c.isspace()])


def cut(text: str) -> list[str]:
    """Keys of a text's pieces: 'x' is the piece ' x', '\\nx' stands for itself, '\\tx' for the piece 'x'."""
    if _DOUBLE_SPACE.search(text) is None:
        keys = text.replace("\n", " \n").split(" ")
        if keys[0]:
            keys[0] = "\t" + keys[0]
            return keys
        return keys[1:]
    pieces = [p for p in _CUT.split(text) if p]
    return [p if p[0] == "\n" else p[1:] if p[0] == " " and p[1:2] not in ("\n", "\t") else "\t" + p for p in pieces]


def piece(key: str) -> str:
    return key if key[:1] == "\n" else key[1:] if key[:1] == "\t" else " " + key


def cuts(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Where the pieces of texts begin in their UTF-8 bytes; row i is data[offsets[i]:offsets[i + 1]], `offsets` starts at 0.

    Besides the places of `cut`, these are commas and full stops after letters,
    so that a word is the same piece with and without them.
    """
    mark = np.flatnonzero((data == 32) | (data == 10) | (data == 44) | (data == 46))
    mark = mark[mark > 0]
    last = data[mark - 1]
    letter = ((last | 32) >= 97) & ((last | 32) <= 122)
    ends = (last > 32) & (last < 127)
    wide = np.flatnonzero(last > 127)
    one, two, three = (data[mark[wide] - k].astype(np.int64) for k in (1, 2, 3))
    ends[wide] = ~np.isin(two << 8 | one, _WIDE_SPACES) & ~np.isin(three << 16 | two << 8 | one, _WIDE_SPACES)
    letter[wide] = (two == 0xC3) & (one != 0x97) & (one != 0xB7)
    starts = np.zeros(len(data) + 1, bool)
    starts[mark] = np.where(data[mark] > 32, letter, ends)
    starts[offsets] = True
    return np.flatnonzero(starts[:-1])


def _byte_letters() -> list[str]:
    """The printable character that a byte-level vocabulary writes for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class WordIds(dict):
    """Little-endian 32-bit ids of each piece by key. Unknown keys are encoded when asked for."""

    def __init__(self, tokenizer: str, known: dict[str, bytes] | None = None, kept: int = KEPT_WORDS):
        super().__init__(known or {})
        self.codec = Tokenizer.from_str(tokenizer)
        self.codec.no_truncation()
        self.codec.no_padding()
        self.letters = _byte_letters()
        self.most = len(self) + kept
        self.spelled: dict[bytes, bytes] = {}  # ids by the pieces themselves, for `encode_all`
        self.table = {**dict(enumerate(self.letters)), 0: " "}
        self.plain = Tokenizer(self.codec.model)
        self.plain.pre_tokenizer = WhitespaceSplit()
        self.lengths = np.array([len(self.codec.id_to_token(i) or "") for i in range(self.codec.get_vocab_size())])

    def __missing__(self, key: str) -> bytes:
        text = piece(key)
        if _LETTERS.fullmatch(text):  # one word for certain: no need to split it
            ids = [t.id for t in self.codec.model.tokenize("".join([self.letters[b] for b in text.encode()]))]
        else:
            ids = self.codec.encode(text, add_special_tokens=False).ids
        value = np.array(ids, "<u4").tobytes()
        if len(self) < self.most:
            self[key] = value
        return value

    def encode(self, text: str | None) -> np.ndarray:
        return np.frombuffer(b"".join([self[k] for k in cut(text or "")]), "<u4")

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts one after the other, how many each text has); every distinct piece is looked up once."""
        offsets, data = text_bytes(texts)
        offsets, data = offsets - offsets[0], data[offsets[0] : offsets[-1]]
        starts = cuts(offsets, data)
        ends = pa.py_buffer(np.append(starts, len(data)).astype(np.int32))
        pieces = pa.Array.from_buffers(pa.binary(), len(starts), [None, ends, pa.py_buffer(data)]).dictionary_encode()
        keys, index = pieces.dictionary.to_pylist(), pieces.indices.to_numpy()
        found = self._encode_pieces(keys)
        size = np.array([len(x) // 4 for x in found], np.int64)
        first = np.cumsum(size) - size
        every = np.frombuffer(b"".join(found), "<u4")
        many = size[index]
        total = np.concatenate([[0], np.cumsum(many)])
        ids = every[np.repeat(first[index] - total[:-1], many) + np.arange(total[-1])]
        return ids, np.diff(total[np.searchsorted(starts, offsets)])

    def _encode_pieces(self, keys: list[bytes]) -> list[bytes]:
        """Ids of pieces given in UTF-8; unknown ones are encoded together."""
        found = [self.spelled.get(k) for k in keys]
        new, words = [i for i, x in enumerate(found) if x is None], []
        for i in new:
            if _LETTER_BYTES.fullmatch(keys[i]):
                words.append(i)
            else:
                found[i] = np.array(self.codec.encode(keys[i].decode(), add_special_tokens=False).ids, "<u4").tobytes()
        # Words need no splitting: their bytes go to the model as its letters, many in one text with blanks between.
        for at in range(0, len(words), TOGETHER):
            some = words[at : at + TOGETHER]
            text = b"\0".join([keys[i] for i in some]).decode("latin-1").translate(self.table)
            coded = self.plain.encode_batch_fast([text], add_special_tokens=False)[0]
            ids = np.array(coded.ids, "<u4")
            edges = np.searchsorted(np.cumsum(self.lengths[ids]), np.cumsum([len(keys[i]) for i in some])) + 1
            joined, edges = ids.tobytes(), [0, *(4 * edges).tolist()]
            for i, start, end in zip(some, edges, edges[1:], strict=False):
                found[i] = joined[start:end]
        room = max(0, self.most - len(self) - len(self.spelled))
        self.spelled.update((keys[i], found[i]) for i in new[:room])
        return found

    def pieces(self) -> list[bytes]:
        """The bytes that each id stands for."""
        size = self.codec.get_vocab_size(with_added_tokens=True)
        back = {letter: b for b, letter in enumerate(self.letters)}
        out = []
        for i in range(size):
            token = self.codec.id_to_token(i) or ""
            out.append(bytes(back[c] for c in token) if all(c in back for c in token) else token.encode())
        return out


class Spelled(dict):
    """By key of a piece: its ids as bytes, the same in decimal, and the bytes they stand for."""

    def __init__(self, words: WordIds):
        super().__init__()
        self.words, self.pieces = words, words.pieces()

    def __missing__(self, key: str) -> tuple[bytes, bytes, bytes]:
        ids = self.words[key]
        numbers = np.frombuffer(ids, "<u4").tolist()
        value = ids, ",".join(map(str, numbers)).encode(), b"".join([self.pieces[i] for i in numbers])
        if len(self) < KEPT_WORDS:
            self[key] = value
        return value


@lru_cache(maxsize=1)
def encoder(tokenizer: str) -> WordIds:
    """The encoder of a Python worker; its later tasks find the words that earlier ones met."""
    return WordIds(tokenizer)


@lru_cache(maxsize=1)
def speller(tokenizer: str, known: Broadcast) -> Spelled:
    """As `encoder`, for round trips with a table of known words."""
    return Spelled(WordIds(tokenizer, known.value, kept=0))


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def common_words(docs: DataFrame, most: int = TABLE_WORDS) -> DataFrame:
    """(key, n) of the commonest pieces of all texts, `most` at most; counted over every document."""

    def count(batches):
        seen = Counter()
        for block in blocks(batches):
            for text in block.column("text").to_pylist():
                seen.update(cut(text or ""))
            if len(seen) > COUNTED_WORDS:
                yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["key", "n"])
                seen = Counter()
        yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["key", "n"])

    words = materialize(docs.select("text").mapInArrow(count, "key string, n long").groupBy("key").agg(F.sum("n").alias("n")).where("n > 1"))
    # Words of any one length of count enter together: the lowest count that keeps the table within its size.
    level = F.floor(F.log2("n") * 8)
    least, held = None, 0
    for at, n in words.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        held += n
        if held > most:
            break
        least = at
    return words.where(level >= least) if least is not None else words.limit(0)


def word_table(docs: DataFrame, tokenizer: str, most: int = TABLE_WORDS) -> DataFrame:
    """(key, ids) of the commonest words, each encoded once."""

    def encode(batches):
        words = WordIds(tokenizer)
        for batch in batches:
            ids = pa.array([words[k] for k in batch.column("key").to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("key"), ids], ["key", "ids"])

    return common_words(docs, most).select("key").mapInArrow(encode, "key string, ids binary")


def piece_table(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(piece, ids) of the commonest words, cut as `encode_all` does; each is encoded once."""

    def encode(batches):
        words = WordIds(tokenizer)
        for batch in batches:
            words.encode_all(pa.array([piece(k) for k in batch.column("key").to_pylist()], pa.string()))
        found = [pa.array(x, pa.binary()) for x in (words.spelled.keys(), words.spelled.values())]
        yield pa.RecordBatch.from_arrays(found, ["piece", "ids"])

    return common_words(docs).select("key").mapInArrow(encode, "piece binary, ids binary").dropDuplicates(["piece"])


def spell(pieces: pa.Array, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Texts that ids stand for; text i has ids[ends[i]:ends[i + 1]]. Bytes that are not valid UTF-8 become U+FFFD."""
    _, offsets, data = pieces.take(pa.array(ids)).buffers()
    edges = np.frombuffer(offsets, np.int32)[ends] if len(ids) else np.zeros(len(ends), np.int32)
    raw = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(edges), data])
    try:
        return raw.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([x.decode("utf-8", "replace") for x in raw.to_pylist()], pa.string())


def round_trip(docs: DataFrame, tokenizer_path: str, most: int = TABLE_WORDS) -> DataFrame:
    """Encode every text and decode its ids again.

    Returns one row per row: `doc_id`, `n_tokens`, `ids` (32-bit ids as
    little-endian bytes) and `decoded` (the text the ids stand for). A null
    text counts as empty: no ids, empty decoded text. Bytes that are not valid
    UTF-8 after decoding become U+FFFD, as the tokenizer's own decoder does.
    Other columns are ignored.
    """
    return _coded(docs, tokenizer_path, most, digests=False)


def round_trip_digests(docs: DataFrame, tokenizer_path: str, most: int = TABLE_WORDS) -> DataFrame:
    """`round_trip` with SHA-256 digests in place of the ids (decimal, joined by commas) and of the decoded text."""
    return _coded(docs, tokenizer_path, most, digests=True)


def _coded(docs: DataFrame, tokenizer_path: str, most: int, digests: bool) -> DataFrame:
    tokenizer = read_tokenizer(tokenizer_path)
    table = word_table(docs, tokenizer, most).toArrow()
    known = docs.sparkSession.sparkContext.broadcast(dict(zip(*(c.to_pylist() for c in table.columns), strict=True)))

    def code(batches):
        words = speller(tokenizer, known)
        for block in blocks(batches):
            n, a, b = [], [], []
            for text in block.column("text").to_pylist():
                ids, numbers, spelled = zip(*[words[k] for k in cut(text)], strict=True) if text else ((), (), ())
                decoded = b"".join(spelled).decode("utf-8", "replace")
                joined = b"".join(ids)
                n.append(len(joined) // 4)
                if digests:
                    a.append(hashlib.sha256(b",".join(numbers)).hexdigest())
                    b.append(hashlib.sha256(decoded.encode()).hexdigest())
                else:
                    a.append(joined)
                    b.append(decoded)
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(n, pa.int64()), pa.array(a), pa.array(b)], names)

    names = ["doc_id", "n_tokens", *(["ids_sha256", "decoded_sha256"] if digests else ["ids", "decoded"])]
    kinds = "ids_sha256 string, decoded_sha256 string" if digests else "ids binary, decoded string"
    return docs.select("doc_id", "text").mapInArrow(code, f"doc_id long, n_tokens long, {kinds}")


def _recoded(batches: Iterator[pa.RecordBatch], kept: list[str], tokenizer: str, known: dict[bytes, bytes]) -> Iterator[pa.RecordBatch]:
    """Rows with the columns `kept`, the text that its ids stand for, their number and the ids.

    Only the words of the table `known` are remembered, and that without a copy:
    a task's memory does not grow with the words it meets.
    """
    words = WordIds(tokenizer, kept=0)
    words.spelled = known
    pieces = pa.array(words.pieces(), pa.binary())
    for block in blocks(batches):
        ids, size = words.encode_all(block.column("text"))
        ends = np.append(0, np.cumsum(size))
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.view(np.int32)))
        columns = [*(block.column(c) for c in kept), spell(pieces, ids, ends), pa.array(size, pa.int64()), lists]
        yield pa.RecordBatch.from_arrays(columns, [*kept, "text", "n_tokens", "token_ids"])


def recode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """`docs` with each text replaced by what its ids decode to, plus `n_tokens` and `token_ids`; all columns stay.

    Columns named `n_tokens` or `token_ids` are replaced. Null texts become empty.
    """
    tokenizer = read_tokenizer(tokenizer_path)
    table = piece_table(docs, tokenizer).toArrow()
    known = docs.sparkSession.sparkContext.broadcast(dict(zip(*(c.to_pylist() for c in table.columns), strict=True)))
    kept = [c for c in docs.columns if c not in ("text", "n_tokens", "token_ids")]

    def code(batches):
        return _recoded(batches, kept, tokenizer, known.value)

    schema = docs.select(*kept, F.col("text").cast("string").alias("text"), F.lit(0).cast("long").alias("n_tokens"), F.array(F.lit(0)).alias("token_ids")).schema
    for field in schema:
        field.nullable = True
    order = [*dict.fromkeys([*docs.columns, "n_tokens", "token_ids"])]
    return docs.select(*kept, "text").mapInArrow(code, schema).select(order)
