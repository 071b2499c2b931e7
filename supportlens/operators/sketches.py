"""Approximate summaries of author activity in bounded memory.

Distinct counts use HyperLogLog++ (`approx_count_distinct`), quantiles the
Greenwald-Khanna summary behind `percentile_approx`; both merge partial
states from every task, so no task ever holds a whole group. Heavy hitters
use Spark's frequent-items sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, col: str, relative_sd: float = 0.01) -> DataFrame:
    """One row: approximate number of distinct non-null values of `col`."""
    return df.agg(F.approx_count_distinct(col, relative_sd).cast("double").alias("approx_distinct"))


def approx_quantiles(
    df: DataFrame, col: str, quantiles: tuple[float, ...], accuracy: int = 10_000
) -> DataFrame:
    """One row per quantile q with a value whose rank lies within N / accuracy of q * N.

    q = 1.0 gives the exact maximum.
    """
    inner = [q for q in quantiles if q < 1.0]
    row = df.agg(
        F.percentile_approx(col, inner, accuracy).alias("__inner"),
        F.max(col).alias("__max"),
    )
    parts = [
        F.struct(F.lit(float(q)).alias("q"), (F.col("__inner")[i] if q < 1.0 else F.col("__max")).alias("value"))
        for i, q in enumerate(quantiles)
    ]
    return row.select(F.inline(F.array(*parts)))


def heavy_hitters(df: DataFrame, col: str, share: float = 0.01, counters: int = 10_000) -> DataFrame:
    """Values of `col` with at least `share` of all rows, with estimated counts.

    One pass with a frequent-items sketch of `counters` items per task, whose
    estimates are within 3.5 / counters of all rows. Every value with at least
    share * N rows is reported, none with fewer than (share - 7 / counters) * N.
    Null values count in N but are never reported.
    """
    least = share - 3.5 / counters
    top = F.expr(f"approx_top_k({col}, {int(1 / least) + 2}, {counters})")
    row = df.agg(F.count(F.lit(1)).alias("total"), top.alias("top"))
    return (
        row.select("total", F.inline("top"))
        .where(F.col("item").isNotNull() & (F.col("count") >= least * F.col("total")))
        .select(F.col("item").alias(col), F.col("count").cast("double").alias("approx_rows"))
    )
