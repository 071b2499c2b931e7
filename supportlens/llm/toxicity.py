"""A convolutional text classifier for toxic documents, trained and applied in Spark tasks.

Every word is embedded through a hash table by itself and by its first
letters; filters one to three words wide run over the whole text, the largest
response of each is kept, and a logistic layer turns these into a score.
Embeddings start from how much more often a word occurs in toxic documents,
less what chance explains, and are trained with the filters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlens.llm import words as W
from supportlens.workspace import materialize

HELD_BYTES = 8 << 20  # text that a task trains on at a time
STEPS = 1_000  # of the score, for choosing cutoffs
CUTOFF = 0.7  # score from which a document counts as toxic
WIDTHS = (1, 2, 3)
FILTERS = 4  # per width
SIZE = 8  # of an embedding
SLOT_BITS = 18
EPOCHS = 3
BATCH = 256
GROUP_BITS = 19  # 64 marks for ids in each group


@dataclass
class Network:
    tags: np.ndarray  # hash of the word in each slot
    vectors: np.ndarray  # embedding of each slot's word; the last row is for unknown words
    filters: list[np.ndarray]  # per width: (place, embedding, filter)
    output: np.ndarray
    bias: float

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        slot = (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        return np.where(self.tags[slot] == hashes, slot, len(self.tags))

    def respond(self, words: np.ndarray, stems: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """(largest response of every filter per document, all responses per width)."""
        pooled, every = np.zeros((len(first) - 1, 0), np.float32), []
        full = np.flatnonzero(np.diff(first))
        embedded = self.vectors[words] + self.vectors[stems]
        for weights in self.filters:
            response = embedded @ weights[0]
            for place in range(1, len(weights)):
                further = np.zeros_like(response)
                further[:-place] = embedded[place:] @ weights[place]
                for k in range(1, place + 1):  # words of the next document are not this one's
                    last = first[1:][full] - k
                    further[last[last >= first[:-1][full]]] = 0
                response += further
            most = np.zeros((len(first) - 1, response.shape[1]), np.float32)
            if len(full):
                most[full] = np.maximum.reduceat(response, first[:-1][full], axis=0)
            pooled = np.hstack([pooled, most])
            every.append(response)
        return pooled, every

    def score(self, found: W.Words) -> np.ndarray:
        pooled, _ = self.respond(self.slots(found.hashes), self.slots(found.stems), found.first)
        return 1 / (1 + np.exp(-(np.maximum(pooled, 0) @ self.output + self.bias).astype(np.float64)))


def _counted(found: W.Words, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, toxic documents, other documents) of every word and word start."""
    row, parts = np.repeat(np.arange(len(toxic)), np.diff(found.first)), []
    for hashes in (found.hashes, found.stems):
        _, once = np.unique(hashes + W.mix(row), return_index=True)  # a document counts once for each word
        parts.append((hashes[once], toxic[row[once]]))
    words, index = np.unique(np.concatenate([w for w, _ in parts]), return_inverse=True)
    bad = np.bincount(index, np.concatenate([x for _, x in parts]), len(words)).astype(np.int64)
    return words, bad, np.bincount(index, minlength=len(words)) - bad


def _labeled(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[W.Words, np.ndarray]]:
    """Words and labels of the rows, in groups of bounded size."""
    found, toxic, size = [], [], 0
    for block in W.blocks(batches):
        found.append(W.split(block.column("text")))  # block by block, as splitting takes many times a text's memory
        toxic.append(block.column("toxic").to_numpy().astype(np.float64))
        size += block.nbytes
        if size >= HELD_BYTES:
            yield W.join(found), np.concatenate(toxic)
            found, toxic, size = [], [], 0
    if found:
        yield W.join(found), np.concatenate(toxic)


def _untrained(rows: DataFrame, seed: int) -> Network:
    """A network whose embeddings start from the documents of each kind that a word occurs in, counted over all `rows`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found, toxic in _labeled(batches):
            words, bad, good = _counted(found, toxic)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(bad), pa.array(good)], ["word", "bad", "good"])

    toxic, total = rows.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    draw, slots = np.random.default_rng(seed), 1 << SLOT_BITS
    share = (toxic + 0.5) / (total + 1)
    filters = [draw.normal(0, 0.1, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
    for weights in filters:
        weights[:, 0, 0], weights[:, 0, 1] = 1, -1
    output = np.concatenate([[0.5, -0.1, 0.1, 0.1] for _ in WIDTHS]).astype(np.float32)
    vectors = np.zeros((slots + 1, SIZE), np.float32)
    net = Network(np.zeros(slots, np.uint64), vectors, filters, output, float(np.log(share / (1 - share))))
    if not 0 < toxic < total:
        net.output[:] = 0
        return net
    counts = rows.mapInArrow(count, "word long, bad long, good long").groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    ratio = F.log((F.col("bad") + 0.5) / (toxic + 1)) - F.log((F.col("good") + 0.5) / (total - toxic + 1))
    chance = 1.5 * F.sqrt(1 / (F.col("bad") + 0.5) + 1 / (F.col("good") + 0.5))
    weighed = counts.select("word", (F.signum(ratio) * F.greatest(F.lit(0.0), F.abs(ratio) - chance)).alias("weight"))
    slot = F.shiftrightunsigned("word", 64 - SLOT_BITS).alias("slot")
    # Of the words in a slot the most telling one stays.
    best = weighed.groupBy(slot).agg(F.max(F.struct(F.abs("weight").alias("size"), "weight", "word")).alias("best"))
    table = best.select("slot", "best.word", "best.weight").toArrow()
    at = table["slot"].to_numpy()
    net.tags[at] = table["word"].to_numpy().view(np.uint64)
    net.vectors[at, 0] = table["weight"].to_numpy()
    net.vectors[:-1, 1:] = 0.02 * draw.standard_normal((slots, SIZE - 1), np.float32)
    return net


def _learn(net: Network, found: W.Words, toxic: np.ndarray, squares: list[np.ndarray], draw: np.random.Generator) -> None:
    """Train the network on some documents; `squares` holds the sums of squared slopes so far."""
    slots = len(net.tags)
    words, stems = net.slots(found.hashes), net.slots(found.stems)
    rate = 0.03

    def step(values: np.ndarray, total: np.ndarray, slope: np.ndarray, rows=slice(None)) -> None:
        total[rows] += slope * slope
        values[rows] -= rate * slope / np.sqrt(total[rows])

    for _ in range(EPOCHS):
        order = draw.permutation(len(toxic))
        for at in range(0, len(order), BATCH):
            chosen = order[at : at + BATCH]
            size = (found.first[1:] - found.first[:-1])[chosen]
            first = np.concatenate([[0], np.cumsum(size)])
            take = np.repeat(found.first[:-1][chosen] - first[:-1], size) + np.arange(first[-1])
            w, s = words[take], stems[take]
            pooled, every = net.respond(w, s, first)
            active = np.maximum(pooled, 0)
            error = 1 / (1 + np.exp(-(active @ net.output + net.bias))) - toxic[chosen]
            error = (error / len(chosen)).astype(np.float32)
            back = np.outer(error, net.output) * (pooled > 0)
            slopes, touched, moved = [], [], []
            for k, (weights, response) in enumerate(zip(net.filters, every, strict=True)):
                slope = np.zeros_like(weights)
                for f in range(FILTERS):
                    push = back[:, k * FILTERS + f]
                    docs = np.flatnonzero(push)
                    top = [first[d] + response[first[d] : first[d + 1], f].argmax() for d in docs]
                    for place in range(len(weights)):
                        inside = [(d, t + place) for d, t in zip(docs, top, strict=True) if t + place < first[d + 1]]
                        if inside:
                            d, t = np.array(inside).T
                            slope[place, :, f] += push[d] @ (net.vectors[w[t]] + net.vectors[s[t]])
                            touched += [w[t], s[t]]
                            moved += [np.outer(push[d], weights[place, :, f])] * 2
                slopes.append(slope)
            step(net.output, squares[-2], error @ active)
            squares[-1] += float(error.sum()) ** 2
            net.bias -= rate * float(error.sum()) / float(squares[-1]) ** 0.5
            for weights, total, slope in zip(net.filters, squares[1:-2], slopes, strict=True):
                step(weights, total, slope)
            if touched:
                rows, index = np.unique(np.concatenate(touched), return_inverse=True)
                change = np.zeros((len(rows), SIZE), np.float32)
                np.add.at(change, index, np.concatenate(moved))
                known = rows < slots
                step(net.vectors, squares[0], change[known], rows[known])


def fit(rows: DataFrame, seed: int = 7) -> Network:
    """Train on all `rows` with `text` and `toxic` 0 or 1; with one kind only, every score is that kind's share.

    Every task trains a copy on its own documents. The result is their mean, in
    which an embedding weighs more the more a task's documents changed it.
    """
    net = _untrained(rows, seed)
    if not net.output.any():
        return net
    sent = rows.sparkSession.sparkContext.broadcast(net)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, draw, used = sent.value, np.random.default_rng(seed), 0
        own = Network(start.tags, start.vectors.copy(), [f.copy() for f in start.filters], start.output.copy(), start.bias)
        squares = [np.full_like(x, 1e-3) for x in (own.vectors, *own.filters, own.output, np.zeros(()))]
        for found, toxic in _labeled(batches):
            _learn(own, found, toxic, squares, draw)
            used += len(toxic)
        if used:
            rest = np.concatenate([*(f.ravel() for f in own.filters), own.output, [own.bias]]).astype(np.float64)
            rest = np.append(rest, np.zeros(-len(rest) % SIZE)).reshape(-1, SIZE)
            moved = np.flatnonzero((own.vectors != start.vectors).any(axis=1))
            slots = np.concatenate([moved, -1 - np.arange(len(rest))])  # the other weights follow in rows below 0
            weight = np.concatenate([squares[0][moved].sum(axis=1), np.full(len(rest), used)]).astype(np.float64)
            change = np.vstack([(own.vectors[moved] - start.vectors[moved]).astype(np.float64), rest]) * weight[:, None]
            yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(weight), *map(pa.array, change.T.copy())], ["slot", "weight", *places])

    places = [f"change{k}" for k in range(SIZE)]
    learned = rows.mapInArrow(learn, ", ".join(["slot long", "weight double", *(f"{p} double" for p in places)]))
    table = learned.groupBy("slot").agg(*((F.sum(p) / F.sum("weight")).alias(p) for p in places)).toArrow()
    slot, change = table["slot"].to_numpy(), np.column_stack([table[p].to_numpy() for p in places])
    embedded = slot >= 0
    net.vectors[slot[embedded]] += change[embedded].astype(np.float32)
    rest = change[~embedded][np.argsort(-slot[~embedded])].ravel()
    for weights in (*net.filters, net.output):
        weights[...], rest = rest[: weights.size].reshape(weights.shape), rest[weights.size :]
    net.bias = float(rest[0])
    return net


def calibrate(scored: DataFrame) -> dict[str | None, float]:
    """Per language, the cutoff in the middle of those that misjudge the fewest of all `scored` rows (`lang`, `score`, `toxic`).

    Cutoffs are told apart by STEPS steps of the score.
    """
    step = F.least(F.floor(F.col("score") * STEPS), F.lit(STEPS - 1)).alias("step")
    counts = scored.groupBy("lang", step).agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    # Most languages have few steps with any rows: one list for each.
    steps = counts.groupBy("lang").agg(F.collect_list(F.struct("step", "bad", "good")).alias("steps"))
    out = {}
    for language, found in steps.toLocalIterator():
        at, bad, good = np.array(found, np.int64).T
        y, n = np.bincount(at, bad, STEPS), np.bincount(at, good, STEPS)
        if y.sum() + n.sum() >= 20 and y.sum() and n.sum():
            wrong = np.concatenate([[0], np.cumsum(y)]) + n.sum() - np.concatenate([[0], np.cumsum(n)])
            best = np.flatnonzero(wrong == wrong.min())
            out[language] = float(np.clip((best[0] + best[-1]) / 2 / STEPS, 0.3, 0.9))
    return out


@dataclass
class Classifier:
    network: Network
    cutoffs: dict[str | None, float]


def _perhaps_labeled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """All `docs` whose `doc_id` is in `labels` and few others, so that a join moves few texts in vain.

    Ids are marked by hash in a bitmap of fixed size, which every task gets.
    """
    kind = docs.schema["doc_id"].dataType  # equal ids of different types have different hashes
    hashed = labels.select(F.xxhash64(F.col("doc_id").cast(kind)).alias("hash"))
    group, bit = F.shiftrightunsigned("hash", 64 - GROUP_BITS).alias("group"), F.expr("int(hash & 63)")
    marks = hashed.groupBy(group).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("marks"))
    found = docs.withColumn("hash", F.xxhash64("doc_id")).withColumn("group", group).join(F.broadcast(marks), "group")
    return found.where(F.getbit("marks", bit) == 1).select(docs.columns)


def train(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Fit on all documents (`doc_id`, `text`, `lang`) that `labels` marks with `toxic` 0 or 1; other values are ignored.

    A document labeled both ways counts as toxic. Cutoffs per language come from
    all labeled documents: each half is scored by a network that saw the other
    half only. A language with too few examples has none and takes CUTOFF.
    """
    labels = labels.where("toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2)).alias("half")
    # Merged however few labels there are: the tasks need their memory for texts, not for a table of labels.
    joined = _perhaps_labeled(docs.select("doc_id", "text", "lang"), labels).join(labels.hint("merge"), "doc_id")
    rows = materialize(joined.select("text", "lang", "toxic", half), "labeled")
    scored = []
    for own in (0, 1):
        other = Classifier(fit(rows.where(F.col("half") != own)), {})
        held = rows.where(F.col("half") == own).withColumnRenamed("toxic", "label")
        scored.append(score(held, other).select("lang", "score", F.col("label").alias("toxic")))
    return Classifier(fit(rows), calibrate(scored[0].union(scored[1])))


def score(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """`docs` with `score` (0 to 1, higher: likelier toxic) and `toxic` (the score reaches the language's cutoff).

    The score depends on the text alone. Null, empty and blank texts get the
    score of a text without telling words. All columns and rows stay; columns
    already named `score` or `toxic` are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(classifier)
    kept = docs.drop("score", "toxic")

    def rate(batches):
        for block, scores, toxic in _rated(batches, sent.value):
            yield pa.RecordBatch.from_arrays([*block.columns, pa.array(scores), pa.array(toxic)], [*block.schema.names, "score", "toxic"])

    schema = kept.select("*", F.lit(0.0).alias("score"), F.lit(True).alias("toxic")).schema
    return kept.mapInArrow(rate, schema)


def _rated(batches: Iterator[pa.RecordBatch], classifier: Classifier) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Blocks of rows with their scores and whether each reaches its language's cutoff."""
    for block in W.blocks(batches):
        scores = classifier.network.score(W.split(block.column("text")))
        least = np.array([classifier.cutoffs.get(x, CUTOFF) for x in block.column("lang").to_pylist()]).reshape(-1)
        yield block, scores, scores >= least


def without_toxic(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """The rows of `docs` that `score` does not call toxic; all columns stay."""
    sent = docs.sparkSession.sparkContext.broadcast(classifier)

    def choose(batches):
        for block, _, toxic in _rated(batches, sent.value):
            yield block.filter(pa.array(~toxic))

    return docs.mapInArrow(choose, docs.schema)
