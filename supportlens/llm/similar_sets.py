"""Documents whose sets of word shingles are similar: an exact Jaccard join by partition signatures.

Two sets with a Jaccard similarity of at least `percent`/100 differ in few
shingles. Hash the shingles into groups of parts: some group then holds so few
differences that a subset of its parts is equal in both sets. Each set
therefore gives one signature for every such subset, per band of set sizes,
and similar sets share a signature. Sets that share one, directly or through
others, are first compared by short sketches, which rule out most of them and
never a similar pair. What remains is compared exactly. Both comparisons run in
tiles of bounded size.

Copies (equal sets) are one node throughout, so a text repeated a million
times costs one comparison. Only spanning links leave a tile, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlens.llm import words as W
from supportlens.llm.filters import KeyFilter, matching
from supportlens.llm.graph import components, roots
from supportlens.operators.joins import attach_by_key
from supportlens.workspace import materialize

BAND_RATIO = 1.3  # largest over smallest set size of a band
TILE_SETS, TILE_SHINGLES = 1024, 1 << 20  # most of a tile, on average; a task compares two
SKETCH_SETS, SKETCH_BYTES = 8192, 1 << 24  # the same for sketches
ATTEMPTS = 4  # ways to deal shingles out to parts before signatures of empty parts are sent
BUFFERED = 1 << 19  # signatures a task holds before it merges and sends them


@lru_cache(maxsize=4096)
def band_limits(top: int) -> tuple[int, ...]:
    """Largest set size of each band, up to the one that holds `top`."""
    limits = [1]
    while limits[-1] < top:
        limits.append(max(limits[-1] + 1, int(limits[-1] * BAND_RATIO)))
    return tuple(limits)


@lru_cache(maxsize=4096)
def layout(low: int, high: int, percent: int) -> tuple[int, int, int, int]:
    """(groups, parts of a group, parts left out of a subset, spare groups) for pairs whose larger set is in a band.

    `low` is the smallest set that can take part, `high` the largest. Of the
    layouts whose subsets hold enough shingles to be telling, the one with the
    fewest signatures is taken. Spare groups make up for groups in which a
    small set has no shingle at all.
    """
    differences = 2 * high * (100 - percent) // (100 + percent)
    telling = 4 if differences >= 20 else 8
    options = []
    for left_out in range(1, 5):
        for parts in range(left_out + 1, left_out + 5):
            groups = differences // (left_out + 1) + 1
            mean = low / groups * (parts - left_out) / parts
            bare = min(1.0, math.comb(parts, left_out) * math.exp(-mean))
            spare = math.ceil(1.3 * groups * bare) + 1 if groups >= 8 else 0
            cost = (groups + spare) * math.comb(parts, left_out)
            options.append((mean < telling, cost if mean >= telling else -mean, groups + spare, parts, left_out, spare))
    return min(options)[2:]


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of one set of distinct shingle hashes; sets at least `percent` % similar share one."""
    size = len(shingles)
    largest = size * 100 // percent
    limits = band_limits(largest)
    found = []
    low_half = (shingles & np.uint64(0xFFFFFFFF)).astype(np.float64)
    high_half = (shingles >> np.uint64(32)).astype(np.float64)
    for band in range(int(np.searchsorted(limits, size)), len(limits)):
        least = -(-(limits[band - 1] + 1 if band else 1) * percent // 100)
        groups, parts, left_out, spare = layout(least, limits[band], percent)
        cells = groups * parts
        subsets = np.array(list(combinations(range(parts), parts - left_out)))
        odd = np.uint64(2) * subsets.astype(np.uint64) + np.uint64(1)
        for attempt in range(ATTEMPTS):
            cell = (W.mix(shingles + np.uint64(attempt)) % np.uint64(cells)).astype(np.int64)
            filled = np.bincount(cell, minlength=cells).reshape(groups, parts)
            content = np.bincount(cell, low_half, cells).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            content = W.mix(content ^ np.bincount(cell, high_half, cells).astype(np.uint64)).reshape(groups, parts)
            tag = np.arange(groups * len(subsets), dtype=np.uint64).reshape(groups, -1) + np.uint64((band * ATTEMPTS + attempt + 1) << 40)
            made = W.mix((content[:, subsets] * odd).sum(axis=2, dtype=np.uint64) ^ W.mix(tag))
            bare = filled[:, subsets].sum(axis=2) == 0
            # At least spare + 1 groups are nearly equal in both sets, so a match shows without bare subsets if
            # either set has few of them. Two sets with many both go on to the next way to deal out shingles.
            enough = bare.any(axis=1).sum() <= spare
            found.append(made[~bare] if enough or attempt < ATTEMPTS - 1 else made.ravel())
            if enough:
                break
    return np.concatenate(found)


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], np.ndarray]]:
    """Per block: its rows, each row's distinct shingles, and each set's id (0: no words)."""
    for block in W.blocks(batches):
        found = W.split(block.column("text"))
        sets = [np.unique(W.shingles(found.row(i), width)) for i in range(block.num_rows)]
        ids = np.array([s.sum(dtype=np.uint64) if len(s) else 0 for s in sets], np.uint64)
        sizes = np.array([len(s) for s in sets], np.uint64)
        yield block, sets, np.where(sizes > 0, W.mix(ids ^ W.mix(sizes)) | np.uint64(1), np.uint64(0)).view(np.int64)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Two to four bits for each shingle: whether an odd number of shingles falls on a bit.

    Every bit in which two sketches differ stands for at least one shingle that only one of the sets has.
    """
    bits = max(64, 1 << (2 * len(shingles) - 1).bit_length())
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.uint64)


def may_be_similar(sketches: list[np.ndarray], sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of sets that differ in few enough bits to be at least `percent` % similar; no similar pair is missed."""
    order = np.argsort(sizes, kind="stable")
    sizes, lengths = sizes[order], np.array([len(sketches[i]) for i in order])
    found = [np.zeros((2, 0), np.int64)]
    for length in np.unique(lengths):
        own = np.flatnonzero(lengths == length)
        end = int(np.searchsorted(sizes, sizes[own[-1]] * 100 // percent, "right"))
        # A longer sketch folds into a shorter one, as the bits of a shingle are the last ones of its hash.
        table = np.stack([np.bitwise_xor.reduce(sketches[i].reshape(-1, length), axis=0) for i in order[own[0] : end]], axis=1)
        for at, a in enumerate(own):
            last = int(np.searchsorted(sizes, sizes[a] * 100 // percent, "right")) - own[0]
            differ = np.zeros(last - at - 1, np.int64)
            for word in table:
                differ += np.bitwise_count(word[at + 1 : last] ^ word[at])
            b = np.flatnonzero((100 + percent) * differ <= (100 - percent) * (sizes[a] + sizes[a + 1 : own[0] + last])) + a + 1
            found.append(np.stack([np.full(len(b), a), b]))
    a, b = np.concatenate(found, axis=1)
    return order[a], order[b]


def document_sets(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, text_key, n_shingles, set_id, sketch) per row; equal sets have equal ids, a text without words has none."""

    def measure(batches):
        for block, sets, ids in _sets(batches, width):
            arrays = [block.column("doc_id"), block.column("text_key"), pa.array([len(s) for s in sets], pa.int64())]
            short = pa.array([sketch(s).tobytes() if len(s) else None for s in sets], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [*arrays, pa.array(ids, mask=ids == 0), short], ["doc_id", "text_key", "n_shingles", "set_id", "sketch"]
            )

    return docs.mapInArrow(measure, "doc_id long, text_key long, n_shingles long, set_id long, sketch binary")


def _merge(keys: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    """One row per signature; other sets with it are tied to the first by a signature that only the two share."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    first = np.concatenate([[True], keys[1:] != keys[:-1]])
    head = ids[first][np.cumsum(first) - 1]
    other = np.unique(np.stack([head, ids], 1)[ids != head], axis=0)
    own = W.mix(W.mix(other[:, 0].view(np.uint64)) ^ other[:, 1].view(np.uint64))
    columns = [np.concatenate([keys[first], own, own]).view(np.int64), np.concatenate([ids[first], *other.T])]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["signature", "set_id"])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between successive sets of the same signature, from rows sorted by signature."""
    last = None
    for batch in batches:
        key, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        if last is not None:
            key, ids = np.concatenate([last[0], key]), np.concatenate([last[1], ids])
        last = (key[-1:], ids[-1:]) if len(key) else last
        same = (key[1:] == key[:-1]) & (ids[1:] != ids[:-1])
        pairs = np.unique(np.stack([ids[:-1][same], ids[1:][same]], 1), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def shared_shingles(docs: DataFrame, width: int, rate: int) -> KeyFilter:
    """Of every `rate`-th shingle by hash, those that more than one set holds."""

    def count(batches):
        for _, sets, ids in _sets(batches, width):
            _, distinct = np.unique(ids, return_index=True)
            some = np.concatenate([sets[i][sets[i] % np.uint64(rate) == 0] for i in distinct])
            found, n = np.unique(some, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n > 1)], ["shingle", "twice"])

    rows = docs.mapInArrow(count, "shingle long, twice boolean").groupBy("shingle")
    rows = rows.agg((F.max("twice") | (F.count("*") > 1)).alias("shared")).where("shared")
    return KeyFilter.build(rows.select("shingle"))


def candidate_links(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Links that connect all sets sharing a signature. Each task sends one row per signature at most.

    A set can only have a partner if at most 100 - `percent` % of its shingles
    are its own. A part of the shingles, larger than that share, is counted
    first, and sets with too many of their own send no signatures.
    """
    rate = 1 << int(math.log2(100 / (1.2 * max(1, 100 - percent))))
    shared = docs.sparkSession.sparkContext.broadcast(shared_shingles(docs, width, rate))

    def alone(shingles: np.ndarray) -> bool:
        own = ~shared.value.holds(shingles[shingles % np.uint64(rate) == 0])
        return 100 * own.sum() > (100 - percent) * len(shingles)

    def emit(batches):
        keys, ids, held = [], [], 0
        for _, sets, set_ids in _sets(batches, width):
            _, distinct = np.unique(set_ids, return_index=True)
            for i in distinct:
                if len(sets[i]) and not alone(sets[i]):
                    keys.append(signatures(sets[i], percent))
                    ids.append(np.full(len(keys[-1]), set_ids[i]))
                    held += len(keys[-1])
                if held > BUFFERED:
                    yield _merge(np.concatenate(keys), np.concatenate(ids))
                    keys, ids, held = [], [], 0
        if held:
            yield _merge(np.concatenate(keys), np.concatenate(ids))

    rows = docs.mapInArrow(emit, "signature long, set_id long")
    return rows.repartition("signature").sortWithinPartitions("signature").mapInArrow(_shared, "a long, b long")


def _linked(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of all sets at least `percent` % similar."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, index, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[index] > 1
    owner, index = owner[shared], np.unique(index[shared], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(index, kind="stable")
    owner, index = owner[order], index[order]
    for at in range(0, int(index[-1]) + 1 if len(index) else 0, 8192):
        a, b = np.searchsorted(index, [at, at + 8192])
        held = np.zeros((len(sets), 8192), np.float32)
        held[owner[a:b], index[a:b] - at] = 1
        common += held @ held.T
    sizes = np.array([len(s) for s in sets], np.float64)
    either = sizes[:, None] + sizes - common
    return np.nonzero(np.triu(100 * common.astype(np.float64) >= percent * either, 1))


def _spanning(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """Links of each set to the first one that the index pairs tie it to."""
    label = roots(a, b, len(ids))
    tied = label != np.arange(len(ids))
    return pd.DataFrame({"a": ids[tied], "b": ids[label[tied]]})


def _in_tiles(rows: DataFrame, compare: Callable[[pd.DataFrame], pd.DataFrame]) -> DataFrame:
    """Links that `compare` finds in every two tiles of a component; `rows` has component, set_id, tiles and more."""
    tile = F.pmod(F.hash("set_id"), "tiles")
    pairs = rows.withColumn("tile", tile).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    pairs = pairs.withColumns({"x": F.least("tile", "other"), "y": F.greatest("tile", "other")}).drop("tiles", "tile", "other")
    return pairs.groupBy("component", "x", "y").applyInPandas(compare, "a long, b long")


def sketch_links(sets: DataFrame, candidates: DataFrame, percent: int) -> DataFrame:
    """Links that connect all similar sets and few others, from comparing sketches inside each group of candidates."""
    each = candidates.withColumnRenamed("node", "set_id").join(sets.select("set_id", "n_shingles", "sketch"), "set_id")
    each = materialize(each.dropDuplicates(["set_id"]))
    tiles = F.greatest(F.ceil(F.count("*") / SKETCH_SETS), F.ceil(F.sum(F.length("sketch")) / SKETCH_BYTES)).cast("int")
    groups = each.groupBy("component").agg(tiles.alias("tiles"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        sketches = [np.frombuffer(s, np.uint64) for s in rows["sketch"]]
        return _spanning(rows["set_id"].to_numpy(), *may_be_similar(sketches, rows["n_shingles"].to_numpy(), percent))

    return _in_tiles(each.join(groups, "component"), compare)


def exact_links(docs: DataFrame, sets: DataFrame, candidates: DataFrame, width: int, percent: int) -> DataFrame:
    """Links that connect exactly the similar sets, from all comparisons inside each group of candidates."""
    each = sets.groupBy("set_id").agg(F.min("text_key").alias("text_key"), F.first("n_shingles").alias("size"))
    each = materialize(candidates.withColumnRenamed("node", "set_id").join(each, "set_id"))
    tiles = F.greatest(F.ceil(F.count("*") / TILE_SETS), F.ceil(F.sum("size") / TILE_SHINGLES)).cast("int")
    groups = each.groupBy("component").agg(tiles.alias("tiles"))
    members = materialize(each.join(groups, "component").select("component", "set_id", "tiles"))
    wanted = docs.sparkSession.sparkContext.broadcast(KeyFilter.build(each.select("text_key")))

    def read(batches):
        sent = set()
        some = (b.filter(pa.array(wanted.value.holds(b.column("text_key").to_numpy()))) for b in batches)
        for _, found, ids in _sets(some, width):
            fresh = [i for i, s in enumerate(ids.tolist()) if s and s not in sent and not sent.add(s)]
            data = pa.array([found[i].tobytes() for i in fresh], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(ids[fresh], pa.int64()), data], ["set_id", "shingles"])

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("set_id")
        return _spanning(rows["set_id"].to_numpy(), *_linked([np.frombuffer(s, np.uint64) for s in rows["shingles"]], percent))

    rows = docs.select("text", "text_key").mapInArrow(read, "set_id long, shingles binary")
    return _in_tiles(attach_by_key(rows, members, "set_id", how="inner"), compare)


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets are at least `percent` % similar, directly or through others.

    Returns one row per row of `docs`: `doc_id`, `n_shingles` (distinct runs of
    `width` words; a shorter text counts as one run) and `component_id`, the
    smallest `doc_id` of the group. A null, empty or blank text has 0 shingles
    and stands alone. Repeated rows are copies of each other. A null `doc_id`
    is never the smallest unless the whole group has none. Other columns are
    ignored.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    sets = materialize(document_sets(docs, width))
    some = sets.where("set_id IS NOT NULL")
    near = components(candidate_links(docs, width, percent))
    near = components(sketch_links(some, near, percent))
    exact = components(exact_links(docs, some, near, width, percent))
    smallest = sets.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("least"))
    grouped = smallest.join(exact.withColumnRenamed("node", "set_id"), "set_id", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "set_id"))
    least = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    owner = materialize(grouped.join(least, "component").select("set_id", "component_id"))
    return sets.join(owner, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of `docs` without near duplicates: of each group, the document with the smallest `doc_id` stays.

    All columns are kept. Repeated rows of a kept document come down to one
    row; rows with a null `doc_id` stay, as nothing tells them apart.
    """
    groups = similar_documents(docs, width, percent).where("doc_id IS NOT NULL")
    ids = groups.groupBy("doc_id").agg(
        F.count("*").alias("rows"), F.bool_or(F.col("doc_id") == F.col("component_id")).alias("kept")
    )
    unclear = materialize(ids.where("NOT kept OR rows > 1"))
    # The caller's columns travel as one, so none can clash with those added here.
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), F.xxhash64("doc_id").alias("key"))
    keys = unclear.select(F.xxhash64("doc_id").alias("key"))
    clear = matching(keyed, "key", keys, wanted=False).select("doc.*")
    rows = matching(keyed, "key", keys).join(unclear, F.col("doc.doc_id") == unclear["doc_id"], "left").where("kept IS NULL OR kept")
    several = rows.where("rows > 1").select("doc.*").dropDuplicates(["doc_id", "text"])
    return clear.unionByName(rows.where("rows IS NULL OR rows = 1").select("doc.*")).unionByName(several)
