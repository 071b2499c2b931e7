"""Multinomial logistic regression on word counts, fitted to its optimum.

Most words of a corpus occur in one text only. The best weights of such words
follow from that text alone, so they are worked out beside it, in the tasks, each
time the loss is computed. Only the weights of words that texts share are searched
for, which takes few passes over the texts and little memory in the driver.
"""

from __future__ import annotations

import pickle
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlens.functions import text as T
from supportlens.operators.curation import number_rows
from supportlens.operators.joins import attach_by_key
from supportlens.workspace import materialize

PENALTY = 0.01
TOLERANCE = 1e-7  # length of the slope at which the search ends
REMEMBERED = 20  # steps from which the search learns the loss's curvature


@dataclass
class Texts:
    """Texts of a task: the numbers of their shared words one after the other, and one value per text of the rest."""

    label: np.ndarray
    share: np.ndarray  # of all training rows
    own: np.ndarray  # sum of squared counts of the words that no other text has
    first: np.ndarray  # where each text's shared words begin, and the end of the last
    words: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> Texts:
        values = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("label", "share", "own")]
        words = batch.column("words")
        return cls(*values, np.concatenate([[0], np.cumsum(words.value_lengths().to_numpy())]).astype(np.int64), words.flatten().to_numpy())

    def errors(self, weights: np.ndarray, penalty: float) -> tuple[float, np.ndarray]:
        """(loss, class probabilities minus the true class) with the best weights for the texts' own words.

        The last row of `weights` is the intercept. Own words move a text's scores
        by `reach` times its error, which Newton steps find for all texts at once.
        """
        scores = np.tile(weights[-1], (len(self.label), 1))
        full = np.flatnonzero(np.diff(self.first))
        if len(full):
            scores[full] += np.add.reduceat(weights[self.words], self.first[full], axis=0)
        true = np.arange(weights.shape[1]) == self.label[:, None]
        reach = (self.own * self.share / penalty)[:, None]
        moved = np.zeros_like(scores)
        for _ in range(200):
            now = scores + moved
            now -= now.max(axis=1, keepdims=True)
            chance = np.exp(now)
            total = chance.sum(axis=1, keepdims=True)
            chance /= total
            error = chance - true
            damp = 1 + reach * chance
            step = -(moved + reach * error) / damp
            step += chance / damp * reach * (chance * step).sum(axis=1, keepdims=True) / (chance / damp).sum(axis=1, keepdims=True)
            length = np.sqrt(2 * (step * step).sum(axis=1, keepdims=True))
            if not len(length) or length.max() < 1e-11:
                break
            moved += step * np.log1p(length) / np.maximum(length, 1e-300)  # shorter far from the solution, so it always gets there
        loss = np.log(total[:, 0]) - now[true] + (moved * moved).sum(axis=1) / np.maximum(2 * reach[:, 0], 1e-300)
        return float(self.share @ loss), error

    def slope(self, weights: np.ndarray, penalty: float) -> np.ndarray:
        """The slope of the loss by weight, with the loss itself in one more row."""
        loss, error = self.errors(weights, penalty)
        error *= self.share[:, None]
        each = np.repeat(error, np.diff(self.first), axis=0)
        out = np.stack([np.bincount(self.words, e, len(weights) + 1) for e in each.T], axis=1)
        out[-2], out[-1] = error.sum(axis=0), loss
        return out


def minimize(loss: Callable[[np.ndarray], tuple[float, np.ndarray]], at: np.ndarray, tolerance: float = TOLERANCE) -> np.ndarray:
    """The lowest point of a convex function that gives its value and slope (L-BFGS)."""
    value, slope = loss(at)
    known: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=REMEMBERED)
    while np.linalg.norm(slope) > tolerance:
        way, parts = -slope, []
        for step, bend in reversed(known):
            parts.append((step * way).sum() / (step * bend).sum())
            way = way - parts[-1] * bend
        if known:
            step, bend = known[-1]
            way = way * ((step * bend).sum() / (bend * bend).sum())
        for step, bend in known:
            way = way + (parts.pop() - (bend * way).sum() / (step * bend).sum()) * step
        size, fall = 1.0, (way * slope).sum()
        while True:
            new_value, new_slope = loss(at + size * way)
            if new_value <= value + 1e-4 * size * fall + 1e-15:
                break
            size /= 2
            if size < 1e-9:
                return at
        step, bend = size * way, new_slope - slope
        if (step * bend).sum() > 0:
            known.append((step, bend))
        at, value, slope = at + step, new_value, new_slope
    return at


def fit(rows: DataFrame, classes: int, penalty: float = PENALTY) -> tuple[DataFrame, list[float]]:
    """(words with `term`, `uses` and `weights` by class, intercepts) for `rows` with `label` (from 0) and `text`.

    They minimise the mean over rows of minus the log of the true class's
    probability, plus `penalty` / 2 times the sum of squared weights. The driver
    holds the weights of words that occur in more than one text.
    """
    spark = rows.sparkSession
    texts = rows.groupBy("label", F.coalesce("text", F.lit("")).alias("text")).agg(F.count("*").alias("rows"))
    texts = materialize(texts.withColumn("key", F.monotonically_increasing_id()), "texts")
    total = texts.agg(F.sum("rows")).first()[0]
    counts = texts.select("key", "rows", F.explode(T.tokens("text")).alias("term")).groupBy("key", "rows", "term").agg(F.count("*").alias("n"))
    counts = materialize(counts, "text_words")
    terms = counts.groupBy("term").agg(F.count("*").alias("texts"), F.sum(F.col("n") * F.col("rows")).alias("uses"))
    shared = materialize(number_rows(terms.where("texts > 1"), [F.col("term").asc()], "number"), "shared_words")
    numbered = materialize(attach_by_key(counts, shared.select("term", "texts", (F.col("number") - 1).cast("int").alias("number")), "term", weight="texts"), "numbered")
    words = F.flatten(F.collect_list(F.when(F.col("number").isNotNull(), F.array_repeat("number", F.col("n").cast("int")))))
    own = F.sum(F.when(F.col("number").isNull(), F.col("n") * F.col("n")).otherwise(0)).cast("double")
    held = texts.select("key", "label", (F.col("rows") / total).alias("share")).join(numbered.groupBy("key").agg(own.alias("own"), words.alias("words")), "key", "left")
    none = F.array().cast("array<int>")
    held = materialize(held.select("key", "label", "share", F.coalesce("own", F.lit(0.0)).alias("own"), F.coalesce("words", none).alias("words")), "examples")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(Texts.of(batch))], pa.binary())], ["texts"])

    # Every pass reads the examples again, so the executors keep them as arrays.
    packed = held.mapInArrow(pack, "texts binary").rdd.map(lambda row: pickle.loads(row.texts)).persist(StorageLevel.MEMORY_AND_DISK)

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        sent = spark.sparkContext.broadcast(weights)
        slope = packed.map(lambda texts: texts.slope(sent.value, penalty)).treeReduce(np.add)
        sent.destroy()
        slope, value = slope[:-1], slope[-1, 0] + penalty / 2 * (weights[:-1] ** 2).sum()
        slope[:-1] += penalty * weights[:-1]
        return float(value), slope

    best = minimize(loss, np.zeros((shared.count() + 1, classes)))
    packed.unpersist()
    sent = spark.sparkContext.broadcast(best)

    def pull(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = Texts.of(batch)
            _, error = texts.errors(sent.value, penalty)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array([*(-texts.share[:, None] / penalty * error)])], ["key", "pull"])

    table = pa.table({"number": np.arange(1, len(best)), "weights": pa.array([*best[:-1]], pa.list_(pa.float64()))})
    found = shared.join(spark.createDataFrame(table), "number").select("term", "uses", "weights")
    alone = numbered.where("number IS NULL").join(held.mapInArrow(pull, "key long, pull array<double>"), "key")
    alone = alone.select("term", (F.col("n") * F.col("rows")).alias("uses"), F.transform("pull", lambda x: x * F.col("n")).alias("weights"))
    return materialize(found.union(alone), "weights"), best[-1].tolist()
