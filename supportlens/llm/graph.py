"""Connected components of a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlens.workspace import materialize

# Links that one task can resolve in about 200 MB; longer tables are shortened by star rounds first.
FINISH_LINKS = 4_000_000


def roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For nodes 0..n-1 linked by (a[i], b[i]): the smallest node that each can reach."""
    label = np.arange(n)
    while True:
        x, y = label[a], label[b]
        low = np.minimum(x, y)
        if np.array_equal(x, y):
            return label
        np.minimum.at(label, x, low)
        np.minimum.at(label, y, low)
        while not np.array_equal(label, further := label[label]):
            label = further


def _resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Components of all links of one task."""
    parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches if b.num_rows]
    if parts:
        a, b = (np.concatenate(x) for x in zip(*parts, strict=True))
        nodes, index = np.unique(np.concatenate([a, b]), return_inverse=True)
        label = roots(index[: len(a)], index[len(a) :], len(nodes))
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[label])], ["node", "component"])


def _stars(links: DataFrame, both: bool) -> DataFrame:
    """Tie the neighbours of each node to the smallest one; `both`: the larger neighbours, else the smaller ones."""
    out = links.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if both:
        out = out.union(links.select("b", "a"))
    low = out.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))
    tied = out.join(low, "u")
    moved = tied.where("v > u") if both else tied.where("v > low").union(low.selectExpr("u", "u AS v", "low"))
    return moved.selectExpr("v AS a", "low AS b").where("a > b").distinct()


def components(links: DataFrame, finish: int = FINISH_LINKS) -> DataFrame:
    """(node, component) for every node of a table of links; component is the smallest node it can reach.

    `links` has two bigint columns; nulls, self-links and repeats are ignored.
    A table of more than `finish` links goes through alternating star rounds,
    each written out, until it is short enough for one task or consists of
    finished stars. Nodes without links are not listed.
    """
    a, b = (F.col(c) for c in links.columns)
    links = materialize(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    before = None
    while (state := links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first())[0] > finish:
        if state == before:
            stars = links.selectExpr("a AS node", "b AS component")
            return stars.union(links.selectExpr("b", "b").distinct())
        before = state
        links = materialize(_stars(materialize(_stars(links, both=True)), both=False))
    return materialize(links.repartition(1).mapInArrow(_resolve, "node long, component long"))
