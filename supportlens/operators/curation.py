"""Curation: raw export rows to typed, cleaned customer messages with a brand flag.

A brand account is an author with more than `threshold` messages in total
(any direction, repeats included) and at least one outbound message. Counting
every row before filtering by direction is deliberate: the count is of all an
author's rows, and only then are outbound rows required.

Per-author totals are a hash aggregate with map-side partial aggregation, so
an author who writes a third of all rows costs one partial count per task,
never one task holding all of that author's rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supportlens.functions import text as T
from supportlens.operators.joins import attach_by_key
from supportlens.workspace import materialize

BRAND_THRESHOLD = 5


def author_totals(raw: DataFrame, author: str = "author_id", inbound: str = "inbound") -> DataFrame:
    """One row per author (null authors as one row): message_count and outbound_count."""
    return raw.groupBy(author).agg(
        F.count(F.lit(1)).alias("message_count"),
        F.count_if(T.flag_is_false(inbound)).alias("outbound_count"),
    )


def brand_authors(raw: DataFrame, threshold: int = BRAND_THRESHOLD, author: str = "author_id") -> DataFrame:
    """Authors with more than `threshold` rows and at least one outbound row.

    The null author is listed when it qualifies; it never joins as a brand.
    """
    return author_totals(raw, author).where(
        (F.col("message_count") > threshold) & (F.col("outbound_count") >= 1)
    )


def with_author_counts(raw: DataFrame, author: str = "author_id") -> DataFrame:
    """Every raw row with `author_message_count`, the number of rows of its author."""
    counts = raw.groupBy(author).agg(F.count(F.lit(1)).alias("author_message_count"))
    return attach_by_key(raw, counts, author, how="left", null_safe=True, weight="author_message_count")


def brand_candidate_rows(raw: DataFrame, threshold: int = BRAND_THRESHOLD, author: str = "author_id") -> DataFrame:
    """Outbound rows whose author has more than `threshold` rows in total."""
    outbound = raw.where(T.flag_is_false("inbound"))
    counts = raw.groupBy(author).agg(F.count(F.lit(1)).alias("author_message_count"))
    counts = counts.where(F.col("author_message_count") > threshold)
    return attach_by_key(outbound, counts, author, how="inner", null_safe=True, weight="author_message_count")


def flag_brands(raw: DataFrame, threshold: int = BRAND_THRESHOLD, author: str = "author_id") -> DataFrame:
    """All rows plus `is_brand`, never null; rows with a null author are never brands."""
    brands = (
        brand_authors(raw, threshold, author)
        .where(F.col(author).isNotNull())
        .select(author, "message_count", F.lit(True).alias("is_brand"))
    )
    flagged = attach_by_key(raw, brands, author, how="left", weight="message_count").drop("message_count")
    return flagged.withColumn("is_brand", F.coalesce(F.col("is_brand"), F.lit(False)))


def _typed_columns(columns: list[str], author: str, text: str, parse_time: Callable[[str], Column]) -> list:
    typed = [F.col(author)]
    for c in columns:
        if c in (author, text):
            continue
        if c == "inbound":
            typed.append(T.parse_flag("inbound").alias("inbound"))
        elif c == "created_at":
            typed.append(parse_time("created_at").alias("created_at"))
        else:
            typed.append(F.col(c))
    typed.append(T.clean_text(text).alias("clean_text"))
    return typed


def typed_inbound(raw: DataFrame, author: str = "author_id", text: str = "text") -> DataFrame:
    """Inbound rows with typed columns and clean text, without the brand flag.

    For jobs that do not need the flag, this skips the per-author aggregate.
    """
    return raw.where(T.flag_is_true("inbound")).select(*_typed_columns(raw.columns, author, text, T.parse_time))


def curate(
    raw: DataFrame,
    threshold: int = BRAND_THRESHOLD,
    author: str = "author_id",
    text: str = "text",
    parse_time: Callable[[str], Column] = T.parse_time,
) -> DataFrame:
    """Raw rows to inbound customer messages with typed columns, clean text and a brand flag.

    Output columns: the author first, the other raw columns in their order
    without the text, then `clean_text` and `is_brand`. Brand totals use all
    rows; only then are rows kept whose direction parses as true. No order is
    promised; use `number_rows` or `earliest` for one. `parse_time` reads
    `created_at`: `text.parse_time`, or `text.parse_written_time` for exports
    that spell times freely.
    """
    flagged = flag_brands(raw, threshold, author)
    return flagged.where(T.flag_is_true("inbound")).select(
        *_typed_columns(raw.columns, author, text, parse_time), F.col("is_brand")
    )


def inbound_rows(raw: DataFrame) -> DataFrame:
    """Raw rows whose direction text means true, all columns unchanged."""
    return raw.where(T.flag_is_true("inbound"))


def time_order(time_col: str = "created_at", id_col: str = "message_id", text_col: str = "clean_text") -> list[Column]:
    """Earliest first (unknown times first), then id as a number, then text."""
    return [F.col(time_col).asc_nulls_first(), *T.message_id_order(id_col), F.col(text_col).asc_nulls_first()]


def number_rows(df: DataFrame, order: list[Column], name: str = "seq_no") -> DataFrame:
    """Number all rows 1, 2, ... in `order` without moving them to one task.

    The rows are range-partitioned by the sort and stored once; each task's
    rows are then numbered from an offset given by the row counts of the
    partitions before it. The offsets table has one row per partition.
    """
    sorted_rows = materialize(
        df.orderBy(*order).select(
            "*",
            F.spark_partition_id().alias("__part"),
            F.monotonically_increasing_id().alias("__pos"),
        )
    )
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        sorted_rows.groupBy("__part")
        .agg(F.count(F.lit(1)).alias("__n"), F.min("__pos").alias("__first"))
        .select("__part", "__first", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    )
    numbered = sorted_rows.join(F.broadcast(offsets), "__part").withColumn(
        name, F.col("__offset") + F.col("__pos") - F.col("__first") + 1
    )
    return numbered.select(name, *df.columns)


def earliest(df: DataFrame, n: int, order: list[Column], name: str = "rank_no") -> DataFrame:
    """The first `n` rows in `order`, numbered from 1.

    Each task keeps only its own first `n` rows before they are merged, so the
    work is a scan plus a merge of at most `n` rows per task.
    """
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias(name), *df.columns)
