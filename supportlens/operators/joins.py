"""Joins of per-key results back onto the rows they came from.

A per-key table (one row per author, per word, ...) is materialized once,
counted and sized. Under a row and a byte limit it is broadcast and joined
where the rows lie.
Above it the join shuffles, and when the table carries a weight (how many rows
each key has), hot keys are salted: a key's row is copied in proportion to its
weight, and the rows of that key are dealt over the copies. The rows are read
once, and no key can make one task hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supportlens.workspace import materialize, stored_bytes

# Most rows, and most stored Parquet bytes, of a per-key table that may be
# broadcast to every executor. Tables joined here hold a key and a few
# counters, well under 100 bytes a row in memory.
BROADCAST_ROW_LIMIT = 500_000
BROADCAST_BYTE_LIMIT = 32 * 1024 * 1024
# Keys with more than one in so many rows are copied when a per-key table is too big to broadcast.
MAX_HOT_KEYS = 100_000


def _join(
    rows: DataFrame, per_key: DataFrame, key: str, how: str, null_safe: bool, broadcast: bool = False, salted: bool = False
) -> DataFrame:
    right = per_key.withColumnsRenamed({key: "__key", "__salt": "__copy"})
    if broadcast:
        right = F.broadcast(right)
    cond = F.col(key).eqNullSafe(F.col("__key")) if null_safe else F.col(key) == F.col("__key")
    if salted:
        cond = cond & (F.col("__salt") == F.col("__copy"))
    return rows.join(right, cond, how).drop("__key", "__salt", "__copy")


def attach_by_key(
    rows: DataFrame,
    per_key: DataFrame,
    key: str,
    how: str = "left",
    null_safe: bool = False,
    weight: str | None = None,
    broadcast_rows: int | None = None,
    max_hot: int | None = None,
    spread: Column | None = None,
) -> DataFrame:
    """Join `per_key` (unique in `key`) onto `rows` with `how` in left, inner or left_semi.

    With `null_safe`, a null key on both sides matches, so null keys form one
    group. `weight` names a column of `per_key` estimating each key's rows.
    `spread` is a whole number that differs between rows of a key; streams must
    give one, other rows are numbered. Limits default to `BROADCAST_ROW_LIMIT` and `MAX_HOT_KEYS`.
    """
    broadcast_rows = BROADCAST_ROW_LIMIT if broadcast_rows is None else broadcast_rows
    max_hot = MAX_HOT_KEYS if max_hot is None else max_hot
    per_key = materialize(per_key)
    if per_key.count() <= broadcast_rows and stored_bytes(per_key) <= BROADCAST_BYTE_LIMIT:
        return _join(rows, per_key, key, how, null_safe, broadcast=True)
    if weight is None:
        return _join(rows, per_key, key, how, null_safe)
    spread = F.monotonically_increasing_id() if spread is None else spread
    return _join_salted(rows, per_key, key, how, null_safe, weight, max_hot, spread)


def _join_salted(
    rows: DataFrame, per_key: DataFrame, key: str, how: str, null_safe: bool, weight: str, max_hot: int, spread: Column
) -> DataFrame:
    total = per_key.agg(F.sum(weight)).first()[0] or 0
    copies = F.greatest(F.lit(1), F.ceil(F.col(weight) * max_hot / F.lit(max(total, 1)))).cast("long")
    counted = per_key.withColumn("__copies", copies)
    hot = counted.where("__copies > 1").select(key, "__copies")
    tagged = _join(rows, hot, key, "left", null_safe, broadcast=True)
    # Null keys that match nothing are dealt out too, so they do not meet in one task.
    many = F.coalesce("__copies", F.lit(1) if null_safe else F.when(F.col(key).isNull(), max_hot).otherwise(1))
    salted = tagged.withColumn("__salt", F.pmod(spread, many)).drop("__copies")
    copied = counted.withColumn("__salt", F.explode(F.sequence(F.lit(0).cast("long"), F.col("__copies") - 1))).drop("__copies")
    return _join(salted, copied, key, how, null_safe, salted=True)
