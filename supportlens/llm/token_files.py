"""Token ids of a corpus in Arrow files: equal-length sequences with masks, open to random access.

Each shard holds record batches of two fixed-size-list columns, `ids` and
`mask` (false marks padding at the shard's end). All sequences have the same
length, so token t of a shard lies in batch t // (length * rows) at a known
place, and a memory-mapped file gives it without copying. A second file beside
each shard lists its documents.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supportlens.llm.bpe import encoder, read_tokenizer
from supportlens.llm.words import blocks
from supportlens.workspace import materialize

LENGTH = 1024
ROWS = 256  # sequences of a record batch

SHARD_SCHEMA = "shard long, file string, documents string, n_tokens long"


def _open(path: str) -> pa.ipc.RecordBatchFileReader:
    store, name = fs.FileSystem.from_uri(path)
    local = isinstance(store, fs.LocalFileSystem)
    return pa.ipc.open_file(pa.memory_map(name) if local else store.open_input_file(name))


class Shard:
    """Random access to the tokens of one shard."""

    def __init__(self, path: str):
        self.file = _open(path)
        self.length = self.file.schema.field("ids").type.list_size
        self.span = self.length * ROWS
        self.held = (-1, None)

    def _batch(self, number: int) -> np.ndarray:
        if self.held[0] != number:
            self.held = (number, self.file.get_batch(number).column("ids").flatten().to_numpy())
        return self.held[1]

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Ids of positions start..end-1; a view into the file where they lie in one batch."""
        parts = []
        for number in range(start // self.span, -(-end // self.span)):
            base = number * self.span
            parts.append(self._batch(number)[max(0, start - base) : end - base])
        return parts[0] if len(parts) == 1 else np.concatenate([*parts, np.zeros(0, np.uint16)])


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 2, length: int = LENGTH) -> DataFrame:
    """Encode all texts in ascending `doc_id` order into Arrow files under `folder`; returns the list of shards.

    `folder` is a path or URI that every executor can write (a shared disk,
    HDFS, an object store). Every document ends with `end_id`; a null or empty
    text is that id alone. Sequences run on across documents. Rows with a null
    `doc_id` come first, rows with equal ids next to each other. A retried task
    writes files of its own, and the list names those of the attempt that
    counted. Ids take 16 bits where the vocabulary allows it. Columns other
    than `doc_id` and `text` are ignored.
    """
    tokenizer = read_tokenizer(tokenizer_path)

    def write(batches):
        words = encoder(tokenizer)
        kind = np.uint16 if max(words.codec.get_vocab_size() - 1, end_id) < 1 << 16 else np.uint32
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        shard, name = TaskContext.get().partitionId(), uuid.uuid4().hex
        ids_type = pa.list_(pa.field("item", pa.from_numpy_dtype(kind), nullable=False), length)
        mask_type = pa.list_(pa.field("item", pa.bool_(), nullable=False), length)
        schema = pa.schema([("ids", ids_type), ("mask", mask_type)])
        index_schema = pa.schema([("doc_id", pa.int64()), ("first", pa.int64()), ("n_tokens", pa.int64())])
        held, waiting, total = [], 0, 0

        def put(ids: np.ndarray, out: pa.ipc.RecordBatchFileWriter) -> None:
            rows = -(-len(ids) // length)
            padded = np.zeros(rows * length, kind)
            padded[: len(ids)] = ids
            values = [pa.array(padded), pa.array(np.arange(rows * length) < len(ids))]
            columns = [pa.FixedSizeListArray.from_arrays(v, type=t) for v, t in zip(values, (ids_type, mask_type), strict=True)]
            out.write_batch(pa.RecordBatch.from_arrays(columns, schema=schema))

        with (
            store.open_output_stream(f"{root}/{name}.tokens.arrow") as file,
            store.open_output_stream(f"{root}/{name}.documents.arrow") as index,
            pa.ipc.new_file(file, schema) as out,
            pa.ipc.new_file(index, index_schema) as listed,
        ):
            for block in blocks(batches):
                encoded, size = words.encode_all(block.column("text"))
                ids = np.insert(encoded, np.cumsum(size), end_id)
                size += 1
                first = total + np.cumsum(size) - size
                listed.write_batch(pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(first), pa.array(size)], schema=index_schema))
                total += int(size.sum())
                held.append(ids)
                waiting += int(size.sum())
                if waiting >= length * ROWS:
                    every = np.concatenate(held)
                    full = len(every) // (length * ROWS) * length * ROWS
                    for at in range(0, full, length * ROWS):
                        put(every[at : at + length * ROWS], out)
                    held, waiting = [every[full:]], len(every) - full
            if waiting:
                put(np.concatenate(held), out)
        base = folder.rstrip("/")
        row = {"shard": [shard], "file": [f"{base}/{name}.tokens.arrow"], "documents": [f"{base}/{name}.documents.arrow"], "n_tokens": [total]}
        yield pa.RecordBatch.from_pydict(row)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return materialize(ordered.mapInArrow(write, SHARD_SCHEMA))


def read_documents(shards: DataFrame, measure: Callable[[np.ndarray], int]) -> DataFrame:
    """(doc_id, start, n_tokens, value) of every document in the files; `measure` turns a document's ids into a number.

    `start` counts the ids of all documents before it.
    """
    before = F.sum("n_tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    placed = materialize(shards.withColumn("base", F.coalesce(before, F.lit(0))))  # one row per file

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard, index = Shard(row["file"]), _open(row["documents"])
                for number in range(index.num_record_batches):
                    listed = index.get_batch(number)
                    first, size = (listed.column(c).to_numpy() for c in ("first", "n_tokens"))
                    value = [measure(shard.tokens(a, a + n)) for a, n in zip(first.tolist(), size.tolist(), strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [listed.column("doc_id"), pa.array(first + row["base"]), pa.array(size), pa.array(value, pa.int64())],
                        ["doc_id", "start", "n_tokens", "value"],
                    )

    files = max(1, placed.count())
    return placed.repartition(files, "shard").mapInArrow(read, "doc_id long, start long, n_tokens long, value long")


def crc32_of_ids(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of the ids as little-endian 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())
