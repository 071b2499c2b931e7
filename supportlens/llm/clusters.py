"""Clusters of vectors around centroids, with distance bounds that spare most vectors the full comparison.

Every vector keeps a lower bound of its distance to all centroids but its own.
When centroids move, the bound need not shrink by the longest move: a cluster's
vectors lie in a sphere, and how much nearer a moved centroid can have come to
that sphere follows from the plane through the sphere's centre and the move.
Only vectors that the loosened bound leaves in doubt are compared with all
centroids again, in whole numbers, so assignments are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supportlens.workspace import materialize

LARGEST = 1 << 27  # scaled components must be smaller, so that squared distances of 64 dimensions fit 64 bits
MARGIN = 1e-6  # share by which bounds are kept looser than computed, far above rounding errors


def loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """By how much each cluster's lower bounds must shrink when centroids move from `old` to `new`.

    For a centroid that moved by m, a vector x comes nearer by m * cos(angle) at
    most, the angle being that between the move and x, seen from the middle of
    the move (x lies inside the asymptotes of a hyperbola around both ends).
    The smallest angle in a sphere is that of its centre less asin(radius /
    distance). `radius` holds each cluster's farthest distance to its old centroid.
    """
    old, new = old.astype(np.float64), new.astype(np.float64)
    move = new - old
    length = np.linalg.norm(move, axis=1)
    out = np.zeros(len(old))
    for a in range(len(old)):
        reach = old[a] - (old + new) / 2
        away = np.linalg.norm(reach, axis=1)
        along = np.einsum("ij,ij->i", reach, move) / np.maximum(length, 1e-300)
        across = np.sqrt(np.maximum(0, away**2 - along**2))
        spread = np.arcsin(np.minimum(1, radius[a] / np.maximum(away, 1e-300)))
        angle = np.where(radius[a] >= away, 0, np.maximum(0, np.arctan2(across, along) - spread))
        nearer = length * np.minimum(1, np.maximum(0, np.cos(angle)) + MARGIN)
        nearer[a] = 0
        out[a] = nearer.max()
    return out


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(cluster, squared distance to it, squared distance to the second nearest); ties take the smaller number."""
    best, second = np.full((2, len(vectors)), np.iinfo(np.int64).max)
    cluster = np.zeros(len(vectors), np.int32)
    for k, centroid in enumerate(centroids):
        away = vectors - centroid
        away = np.einsum("ij,ij->i", away, away)
        closer = away < best
        second = np.where(closer, best, np.minimum(second, away))
        best = np.where(closer, away, best)
        cluster[closer] = k
    return cluster, best, second


@dataclass
class Move:
    """What a pass over the vectors needs: centroids, and how far the bounds kept from the last pass hold."""

    centroids: np.ndarray
    loosened: np.ndarray | None = None  # None on the first pass, when no bounds exist


# A pass writes one row per vector and, per task, one row per cluster with its count, largest distance and sums.
PASS_SCHEMA = (
    "vec_id long, vector array<long>, cluster int, distance long, bound double, "
    "members long, farthest long, total decimal(38,0), sums array<long>"
)


def _assign(rows: DataFrame, move: Move, dimensions: int) -> DataFrame:
    """One pass: every vector with its nearest centroid, and the task's totals by cluster."""
    sent = rows.sparkSession.sparkContext.broadcast(move)
    schema = rows.sparkSession.createDataFrame([], PASS_SCHEMA).schema
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        move = sent.value
        many = len(move.centroids)
        members, farthest = np.zeros((2, many), np.int64)
        sums, total = np.zeros((many, dimensions), np.int64), [0] * many
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = batch.column("vector").flatten().to_numpy().reshape(-1, dimensions)
            if move.loosened is None:
                cluster, distance, second = nearest(vectors, move.centroids)
                bound = np.sqrt(second.astype(np.float64))
            else:
                cluster = batch.column("cluster").to_numpy().copy()
                bound = batch.column("bound").to_numpy() - move.loosened[cluster]
                away = vectors - move.centroids[cluster]
                distance = np.einsum("ij,ij->i", away, away)
                doubt = np.flatnonzero(np.sqrt(distance.astype(np.float64)) * (1 + MARGIN) >= bound * (1 - MARGIN))
                cluster[doubt], distance[doubt], second = nearest(vectors[doubt], move.centroids)
                bound[doubt] = np.sqrt(second.astype(np.float64))
            for k in np.unique(cluster):
                own = cluster == k
                members[k] += own.sum()
                farthest[k] = max(farthest[k], distance[own].max())
                sums[k] += vectors[own].sum(axis=0)
                total[k] += sum(distance[own].tolist())
            rest = [pa.nulls(len(vectors), pa.int64()), pa.nulls(len(vectors), pa.int64()), pa.nulls(len(vectors), pa.decimal128(38, 0)), pa.nulls(len(vectors), pa.list_(pa.int64()))]
            kept = [batch.column("vec_id"), batch.column("vector"), pa.array(cluster), pa.array(distance), pa.array(bound)]
            yield pa.RecordBatch.from_arrays(kept + rest, names)
        seen = np.flatnonzero(members)
        none = [pa.nulls(len(seen), t) for t in (pa.int64(), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(
            [*none, pa.array(seen.astype(np.int32)), pa.nulls(len(seen), pa.int64()), pa.nulls(len(seen), pa.float64()),
             pa.array(members[seen]), pa.array(farthest[seen]), pa.array([total[k] for k in seen], pa.decimal128(38, 0)),
             pa.array(sums[seen].tolist(), pa.list_(pa.int64()))],
            names,
        )

    return materialize(rows.mapInArrow(run, schema), "clusters")


def _totals(assigned: DataFrame, dimensions: int) -> dict[int, tuple]:
    """By cluster: members, largest squared distance, sum of squared distances and of each component."""
    wide = [F.sum(F.col("sums")[k].cast("decimal(38,0)")) for k in range(dimensions)]
    found = assigned.where("members IS NOT NULL").groupBy("cluster").agg(
        F.sum("members"), F.max("farthest"), F.sum("total"), F.array(*wide)
    )
    return {r[0]: tuple(r[1:]) for r in found.collect()}


def whole_numbers(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """(vec_id, vector): usable vectors with each component x as floor(scale * x)."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    fits = lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False))
    usable = F.when(F.size("embedding") == dimensions, F.forall("embedding", fits))
    return vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), scaled.alias("vector"))


def seed_order(seed: int) -> Column:
    """Vectors in an order that looks random but depends on nothing but their ids."""
    return F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)


def clusters(
    vectors: DataFrame, dimensions: int = 64, scale: int = 64, many: int = 16, rounds: int = 3, seed: int = 1
) -> DataFrame:
    """Group vectors around `many` centroids in `rounds` rounds, in whole numbers throughout.

    Components count as floor(scale * x). The first centroids are the vectors
    whose ids come first in `seed_order`. Each round assigns every vector to the
    nearest centroid (ties: the smaller number) and moves each centroid that has
    vectors to floor(mean); a last assignment follows.

    Returns one row per usable row: `vec_id`, `cluster`, `distance` (squared),
    `cluster_inertia` and `inertia` (distances summed over the cluster and over
    all) and `centroid_sha256` (of the centroid's components, joined by commas).
    Left out are vectors that are null, of another length, or hold a null, a
    non-finite value or one of 2**27 / scale and more in size. Repeated rows
    count each; fewer vectors than `many` give fewer clusters; an empty table
    gives an empty result. Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = whole_numbers(vectors, dimensions, scale)
    first = rows.orderBy(seed_order(seed).asc_nulls_last(), "vector").limit(many).select("vector").collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(-1, dimensions)
    assigned = _assign(rows, Move(centroids), dimensions)
    totals = _totals(assigned, dimensions)
    for _ in range(rounds):
        moved = centroids.copy()
        radius = np.zeros(len(centroids))
        for k, (members, farthest, _, sums) in totals.items():
            moved[k] = [int(s) // members for s in sums]
            radius[k] = np.sqrt(float(farthest)) * (1 + MARGIN)
        move = Move(moved, loosening(centroids, moved, radius))
        assigned = _assign(assigned.where("members IS NULL"), move, dimensions)
        centroids, totals = moved, _totals(assigned, dimensions)
    inertia = sum(int(t[2]) for t in totals.values())
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = [(k, int(t[2]), inertia, digest[k]) for k, t in totals.items()]
    about = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.where("members IS NULL").join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
