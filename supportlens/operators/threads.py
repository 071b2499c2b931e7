"""Reply threads: every message's thread root, found by following `in_reply_to` upwards.

Roots are found by pointer jumping: each message points at its parent, and
every round replaces a pointer by its target's pointer, so a chain of depth
d is resolved in about log2(d) rounds of one equi-join each. Each round is
written as a table and read back, which keeps the plan short and lets a
lost executor redo only that round. A message whose parent is missing from
the export is a root. Replies that form a cycle have no first message; the
smallest id of the cycle then stands for it.

Replies to one viral message all point at one key, and the key grows hotter
each round as pointers converge on the root. A pointer table small enough to
broadcast is joined where the rows lie; a bigger one weighs every target by
the pointers that name it, and the join broadcasts the hot targets and
shuffles only the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlens.operators import joins as J
from supportlens.workspace import materialize, stored_bytes


def parent_links(messages: DataFrame, id_col: str = "message_id", parent_col: str = "in_reply_to") -> DataFrame:
    """(id, parent): one row per message id; parent is null when it is not in the export.

    Repeated ids take the smallest non-null parent named by any of their rows.
    """
    links = messages.groupBy(id_col).agg(F.min(parent_col).alias("parent"))
    known = links.select(F.col(id_col).alias("parent"), F.lit(True).alias("__known"))
    return (
        links.join(known, "parent", "left")
        .select(id_col, F.when(F.col("__known"), F.col("parent")).alias("parent"))
    )


def thread_roots(messages: DataFrame, id_col: str = "message_id", parent_col: str = "in_reply_to") -> DataFrame:
    """(id, root): the first message of each message's reply chain (itself for a root)."""
    links = parent_links(messages, id_col, parent_col)
    state = materialize(
        links.select(id_col, F.coalesce("parent", id_col).alias("ptr"), F.col("parent").isNull().alias("top"))
    )
    # The pointer table has one row per message in every round; when it is small
    # enough it is broadcast as it is, and pointer weights are never needed.
    small = state.count() <= J.BROADCAST_ROW_LIMIT and stored_bytes(state) <= J.BROADCAST_BYTE_LIMIT
    links, before = state, None
    while True:
        hop = state.select(F.col(id_col).alias("ptr"), F.col("ptr").alias("__next"), F.col("top").alias("__top"))
        if small:
            joined = state.join(F.broadcast(hop), "ptr", "left")
        else:
            pointed = state.groupBy("ptr").agg(F.count(F.lit(1)).alias("__weight"))
            weighted = hop.join(pointed, "ptr", "left").fillna({"__weight": 0})
            joined = J.attach_by_key(state, weighted, "ptr", how="left", weight="__weight")
        arrived = F.coalesce("__top", F.lit(True)).alias("arrived")
        state = materialize(joined.select(id_col, F.coalesce("__next", "ptr").alias("ptr"), "top", arrived))
        # Every round more chains arrive at their first message; when none does, only cycles are left.
        on_the_way = state.where("NOT arrived").count()
        if on_the_way in (0, before):
            break
        before = on_the_way
    done = state.where("arrived").select(id_col, F.col("ptr").alias("root"))
    if on_the_way == 0:
        return done
    return done.unionByName(_cycle_roots(
        links.join(state.where("NOT arrived").select(id_col), id_col, "left_semi").select(id_col, "ptr"), id_col, on_the_way
    ))


def _cycle_roots(state: DataFrame, id_col: str, n: int) -> DataFrame:
    """(id, root) of the `n` messages whose chains end in a cycle, from their parents: the smallest id on it."""
    state = materialize(state.withColumn("low", F.col(id_col)))
    for _ in range(n.bit_length()):
        hop = state.select(F.col(id_col).alias("ptr"), F.col("ptr").alias("__next"), F.col("low").alias("__low"))
        state = materialize(
            state.join(hop, "ptr").select(id_col, F.col("__next").alias("ptr"), F.least("low", "__low").alias("low"))
        )
    on_cycle = state.select(F.col(id_col).alias("ptr"), F.col("low").alias("root"))
    return state.select(id_col, "ptr").join(on_cycle, "ptr").select(id_col, "root")
