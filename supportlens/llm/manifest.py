"""A Merkle manifest of a table: one root digest for all rows, and for each row the path that proves it belongs.

Rows become leaves; every few neighbours in order are hashed into a node, and
so on up to one root for each group and one for all. The manifest is stored by
content: records of a node's digest and the digests of its children. A proof
starts at the root and goes down to the leaf, taking the child that the leaf's
rank in base `ARITY` names at each level and collecting the others; read
backwards, these are the siblings from leaf to root. Leaves below one node share
the way to it, so all rows are proved in about one step per node.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supportlens.operators.curation import number_rows
from supportlens.operators.joins import attach_by_key
from supportlens.workspace import materialize

ARITY = 8
NO_STEPS = "array<struct<before:string,after:string>>"


def digest(text: Column) -> Column:
    """SHA-256 in lower-case hexadecimal."""
    return F.sha2(text.cast("binary"), 256)


def leaf(fields: list[Column]) -> Column:
    """Digest of a row's fields, each as '-' if null, else its UTF-8 length, a colon and the value."""
    marked = []
    for field in fields:
        value = field.cast("string")
        marked.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return digest(F.concat(*marked))


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


@dataclass
class Manifest:
    """Stored tables of a manifest.

    `leaves`: the rows, with `leaf`, `tree` (a number for each group) and `rank`
    (from 0 within it). `trees`: `tree`, `place` (the group's rank among all),
    `height` (levels above its leaves) and `subroot`. `records`: `digest` and
    `children` of every node, once each.
    """

    leaves: DataFrame
    trees: DataFrame
    records: DataFrame
    root: str | None
    height: int  # levels from the root down to the subroots


def _grow(nodes: DataFrame, most: int) -> tuple[list[DataFrame], DataFrame, int]:
    """Hash runs of neighbours until each tree has one node left.

    `nodes` holds tree, rank, digest and n, the nodes of the tree on this level;
    `most` is the largest n. Returns the records of each level, the remaining
    node of each tree with its height, and the greatest height.
    """
    records, height = [], 0
    tops = nodes.where("n = 1").select("tree", "digest", F.lit(0).alias("height"))
    while most > 1:
        most, height = -(-most // ARITY), height + 1
        run = F.array_sort(F.collect_list(F.struct("rank", "digest")))
        parents = nodes.where("n > 1").groupBy("tree", F.floor(F.col("rank") / ARITY).alias("rank")).agg(
            run["digest"].alias("children"), F.ceil(F.max("n") / ARITY).alias("n")
        )
        nodes = materialize(parents.withColumn("digest", digest(F.array_join("children", ""))), "nodes")
        records.append(nodes.select("digest", "children"))
        tops = tops.union(nodes.where("n = 1").select("tree", "digest", F.lit(height)))
    return records, materialize(tops, "tops"), height


def build(rows: DataFrame, group: str, order: str) -> Manifest:
    """Hash `rows`, which have their digest in `leaf`, into one tree per value of `group` in the order of `order`.

    Nulls come first among groups and within one; rows equal in `order` follow
    by digest. Equal groups of any size are sorted and hashed in parts, never in
    one task.
    """
    rows = materialize(rows, "digests")  # a sort reads its input twice, and digests take a scan of all texts
    tie = rows.withColumn("__tie", F.monotonically_increasing_id())  # lets equal rows lie in several partitions
    keys = [F.col(c).asc_nulls_first() for c in (group, order, "leaf", "__tie")]
    numbered = number_rows(tie, keys, "__seq").drop("__tie")
    groups = numbered.groupBy(group).agg(F.min("__seq").alias("__from"), F.count("*").alias("n"))
    groups = materialize(number_rows(groups, [F.col("__from")], "tree"), "groups")
    leaves = attach_by_key(numbered, groups, group, null_safe=True, weight="n")
    leaves = materialize(leaves.withColumn("rank", F.col("__seq") - F.col("__from")).drop("__seq", "__from"), "leaves")
    most, many = groups.agg(F.coalesce(F.max("n"), F.lit(0)), F.count("*")).first()
    records, tops, _ = _grow(leaves.select("tree", "rank", F.col("leaf").alias("digest"), "n"), most)
    above = tops.select(F.lit(0).alias("tree"), (F.col("tree") - 1).alias("rank"), "digest", F.lit(many).alias("n"))
    upper, root, height = _grow(above, many)
    every = [*records, *upper]
    stored = every[0] if every else leaves.select(F.col("leaf").alias("digest"), F.array("leaf").alias("children")).limit(0)
    for more in every[1:]:
        stored = stored.union(more)
    stored = materialize(stored.groupBy("digest").agg(F.first("children").alias("children")), "records")
    trees = tops.select("tree", (F.col("tree") - 1).alias("place"), "height", F.col("digest").alias("subroot"))
    found = root.select("digest").first()
    return Manifest(leaves.drop("n"), materialize(trees, "trees"), stored, found and found[0], height)


def _step(children: Column, digit: Column) -> Column:
    """What lies beside the chosen child: the digests before it and after it, each joined."""
    return F.struct(
        F.array_join(F.slice(children, 1, digit), "").alias("before"),
        F.array_join(F.slice(children, digit + 2, ARITY), "").alias("after"),
    )


def _descend(front: DataFrame, records: DataFrame, levels: int, until: int) -> DataFrame:
    """Go down from nodes (tree, rank, digest, height, path) to those `until` levels above the leaves, or lower."""
    rank, height = F.col("rank"), F.col("height")

    def below(child: Column, digit: Column) -> Column:
        path = F.array_append("path", _step(F.col("children"), digit))
        return F.struct((rank * ARITY + digit).alias("rank"), child.alias("digest"), (height - 1).alias("height"), path.alias("path"))

    stay = F.array(F.struct("rank", "digest", "height", "path"))
    for _ in range(levels - until):
        next_nodes = F.when(height > until, F.transform("children", below)).otherwise(stay)
        front = front.join(records, "digest", "left").select("tree", F.inline(next_nodes))
    return front


def prove(manifest: Manifest) -> DataFrame:
    """The leaves with their `subroot` and `path`, the (before, after) siblings of each level from leaf to root."""
    spark, records = manifest.leaves.sparkSession, manifest.records
    top = spark.createDataFrame([(0, 0, manifest.root, manifest.height)], "tree long, rank long, digest string, height int")
    top = top.where("digest IS NOT NULL").withColumn("path", F.array().cast(NO_STEPS))
    subroots = _descend(top, records, manifest.height, 0)
    trees = manifest.trees
    front = subroots.select(F.col("rank").alias("place"), "digest", "path").join(trees, "place")
    front = front.select("tree", F.lit(0).cast("long").alias("rank"), "digest", "height", "path")
    deepest = trees.agg(F.max("height")).first()[0] or 0
    # The last level is left to the leaves: a node's path is moved once, not once for each leaf.
    last = _descend(front, records, deepest, 1).join(records, "digest", "left")
    last = last.select("tree", F.col("rank").alias("run"), F.when(F.col("height") == 1, F.col("children")).alias("children"), "path")
    found = manifest.leaves.withColumn("run", F.floor(F.col("rank") / ARITY)).join(last, ["tree", "run"])
    found = found.join(trees.select("tree", "subroot"), "tree")
    digit = (F.col("rank") % ARITY).cast("int")
    whole = F.when(F.col("children").isNull(), F.col("path")).otherwise(F.array_append("path", _step(F.col("children"), digit)))
    return found.withColumn("path", F.reverse(whole)).drop("children", "run", "tree", "rank")


def fold(start: Column, path: Column) -> Column:
    """The root that a leaf's digest and its siblings lead to."""
    return F.aggregate(path, start, lambda done, step: digest(F.concat(step["before"], done, step["after"])))


def siblings(path: Column) -> Column:
    """All siblings on a path, joined from leaf to root."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")
