"""Near-duplicate vectors: an exact cosine join in tiles, leading principal components first.

Vectors are rotated so that the directions with the largest spread come first.
The scalar product over the leading dimensions plus the product of the lengths
of what remains bounds the cosine from above, so most pairs of a tile are
settled after a few dimensions. The first component also orders the tiles:
vectors too far apart on it never meet.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlens.llm import words as W
from supportlens.llm.graph import components, roots
from supportlens.workspace import materialize

TILE_ROWS = 1024
SLICES = 64
BASIS_ROWS = 10_000  # vectors the rotation is fitted on; any rotation gives the same links
STEP = 16


def _bases(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each vector length: principal directions, largest spread first."""
    sample = vectors.select("embedding").orderBy(F.xxhash64("embedding")).limit(BASIS_ROWS).toPandas()["embedding"]
    out = {}
    for size in {len(v) for v in sample}:
        rows = np.stack([v for v in sample if len(v) == size]).astype(np.float64)
        rows /= np.linalg.norm(rows, axis=1, keepdims=True)
        out[size] = np.linalg.eigh(rows.T @ rows)[1][:, ::-1]
    return out


def pairs_above(a: np.ndarray, b: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of rotated unit vectors whose cosine can reach `least`, dropping pairs step by step."""
    rest_a = np.sqrt(np.maximum(0, np.cumsum((a * a)[:, ::-1], axis=1)[:, ::-1]))
    rest_b = np.sqrt(np.maximum(0, np.cumsum((b * b)[:, ::-1], axis=1)[:, ::-1]))
    size, done = a.shape[1], min(STEP, a.shape[1])
    so_far = a[:, :done] @ b[:, :done].T
    bound = so_far + np.outer(rest_a[:, done], rest_b[:, done]) if done < size else so_far
    i, j = np.nonzero(bound >= least - 1e-9)
    so_far = so_far[i, j]
    while done < size and len(i):
        end = min(done + STEP, size)
        so_far = so_far + np.einsum("ij,ij->i", a[i, done:end], b[j, done:end])
        bound = so_far + rest_a[i, end] * rest_b[j, end] if end < size else so_far
        keep = bound >= least - 1e-9
        i, j, so_far, done = i[keep], j[keep], so_far[keep], end
    return i, j


def near_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Link vectors of the same label with a cosine of at least `least`, in double precision.

    Returns one row per row: `vec_id`, `n_links` (other rows linked directly),
    `component_id` (smallest `vec_id` reachable by links, itself included) and
    `kept` (it is that one). Vectors that are null, empty or zero or hold null
    or non-finite values, and those with a null label, link with nothing;
    vectors of different length neither. Repeated rows link with each other.
    Equal vectors are compared once, as one. Other columns are ignored.
    """
    usable = F.expr(
        "label IS NOT NULL AND embedding IS NOT NULL AND forall(embedding, x -> coalesce(not isnan(x) and abs(x) < double('Infinity'), false))"
        " AND exists(embedding, x -> x != 0)"
    )
    rows = vectors.select("vec_id", "label", "embedding").withColumn("usable", F.coalesce(usable, F.lit(False)))
    rows = rows.withColumn("node", F.when(F.col("usable"), F.xxhash64("label", "embedding")))
    nodes = rows.where("usable").groupBy("node").agg(
        F.first("label").alias("label"), F.first("embedding").alias("embedding"),
        F.count("*").alias("copies"), F.min("vec_id").alias("vec_id"),
    )
    nodes = materialize(nodes)
    bases = nodes.sparkSession.sparkContext.broadcast(_bases(nodes))

    def rotate(batches):
        for batch in batches:
            lead, turned = [], []
            for v in batch.column("embedding").to_pylist():
                v = np.asarray(v, np.float64)
                v = v / np.abs(v).max()
                v = v / np.linalg.norm(v)
                v = v @ bases.value[len(v)] if len(v) in bases.value else v
                lead.append(v[0])
                turned.append(v.tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), batch.column("label"), batch.column("copies"), batch.column("embedding"),
                 pa.array(lead, pa.float64()), pa.array(turned, pa.binary())],
                ["node", "label", "copies", "embedding", "lead", "turned"],
            )

    kind = nodes.schema["label"].dataType.simpleString()
    inner = nodes.schema["embedding"].dataType.simpleString()
    turned = nodes.mapInArrow(
        rotate, f"node long, label {kind}, copies long, embedding {inner}, lead double, turned binary"
    ).withColumn("size", F.size("embedding"))
    steps = F.array(*[F.lit(k / SLICES) for k in range(1, SLICES)])
    cuts = turned.groupBy("label", "size").agg(
        F.percentile_approx("lead", steps, 10_000).alias("cuts"),
        F.greatest(F.lit(1), F.ceil(F.count("*") / (SLICES * TILE_ROWS))).cast("int").alias("split"),
        F.count("*").alias("n"),
    )
    # Small labels need fewer slices: thin the cut points so that a slice fills a tile.
    stride = F.greatest(F.lit(1), F.floor(F.lit(SLICES * TILE_ROWS) / F.col("n"))).cast("int")
    cuts = cuts.withColumn("stride", stride).withColumn("cuts", F.expr("filter(cuts, (x, i) -> (i + 1) % stride = 0)"))
    gap = math.sqrt(max(0.0, 2 - 2 * least)) + 1e-9
    placed = turned.join(materialize(cuts.select("label", "size", "cuts", "split")), ["label", "size"])
    for name, shift in (("slice", 0.0), ("low", -gap), ("high", gap)):
        placed = placed.withColumn(name, F.expr(f"size(filter(cuts, c -> c < lead + {shift!r}))"))
    placed = placed.withColumn("tile", F.expr("slice * split + pmod(hash(node), split)"))
    placed = placed.withColumn("other", F.explode(F.expr("sequence(low * split, (high + 1) * split - 1)")))
    placed = placed.select(
        "label", "size", F.least("tile", "other").alias("x"), F.greatest("tile", "other").alias("y"),
        "tile", "node", "copies", "embedding", "turned",
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        own = (rows["tile"] == rows["x"]).to_numpy()
        other = own if rows["x"].iloc[0] == rows["y"].iloc[0] else ~own
        a, b = np.flatnonzero(own), np.flatnonzero(other)
        copies, node = rows["copies"].to_numpy(), rows["node"].to_numpy()
        links = np.zeros(len(rows), np.int64)
        if len(a) and len(b):
            turned = np.stack([np.frombuffer(v, np.float64) for v in rows["turned"]])
            i, j = pairs_above(turned[a], turned[b], least)
            i, j = a[i], b[j]
            i, j = i[i != j], j[i != j]
            exact = np.stack(rows["embedding"].to_list()).astype(np.float64)
            length = np.sqrt(np.einsum("ij,ij->i", exact, exact))
            good = np.einsum("ij,ij->i", exact[i], exact[j]) / (length[i] * length[j]) >= least
            i, j = i[good], j[good]
            np.add.at(links, i, copies[j])
            if other is not own:
                np.add.at(links, j, copies[i])
        else:
            i = j = np.zeros(0, np.int64)
        label = roots(i, j, len(rows))
        hit = links > 0
        return pd.DataFrame({"node": node[hit], "root": node[label[hit]], "links": links[hit]})

    found = placed.groupBy("label", "size", "x", "y").applyInPandas(compare, "node long, root long, links long")
    found = materialize(found)
    group = components(found.select("node", "root"))
    total = found.groupBy("node").agg(F.sum("links").alias("links"))
    owned = nodes.select("node", "copies", "vec_id").join(group, "node", "left").join(total, "node", "left")
    owned = owned.withColumn("component", F.coalesce("component", "node"))
    least_id = owned.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    owned = owned.join(least_id, "component").select(
        "node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return (
        rows.join(materialize(owned), "node", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )
