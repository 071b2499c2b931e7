"""Curation jobs over the raw message export.

Each job takes a session and the folder holding the tables and returns a
lazy DataFrame. The `*_SQL` constants state the same result in DuckDB SQL
over views named like the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlens.functions import text as T
from supportlens.operators import curation as C
from supportlens.plans import sql_text as S
from supportlens.sources.tables import RAW_MESSAGES, read_table


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RAW_MESSAGES)


def count_raw_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of records in the raw export, every row counted."""
    return _raw(spark, tables_dir).agg(F.count(F.lit(1)).alias("n_records"))


COUNT_RAW_RECORDS_SQL = "SELECT count(*) AS n_records FROM raw_messages"


def distinct_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct author id once; null is one value."""
    return _raw(spark, tables_dir).select("author_id").distinct()


DISTINCT_AUTHORS_SQL = "SELECT DISTINCT author_id FROM raw_messages"


def parse_inbound_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw direction text beside its boolean reading."""
    return _raw(spark, tables_dir).select(
        "message_id", F.col("inbound").alias("inbound_text"), T.parse_flag("inbound").alias("inbound")
    )


PARSE_INBOUND_FLAG_SQL = f"""
SELECT message_id, inbound AS inbound_text, {S.flag('inbound')} AS inbound FROM raw_messages
"""


def parse_created_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw creation time text beside the UTC instant it names."""
    return _raw(spark, tables_dir).select(
        "message_id", F.col("created_at").alias("created_at_text"), T.parse_time("created_at").alias("created_at")
    )


PARSE_CREATED_AT_SQL = f"""
SELECT message_id, created_at AS created_at_text, {S.parse_time('created_at')} AS created_at FROM raw_messages
"""


def clean_message_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message id with its cleaned text."""
    return _raw(spark, tables_dir).select("message_id", T.clean_text("text").alias("clean_text"))


CLEAN_MESSAGE_TEXT_SQL = f"SELECT message_id, {S.clean('text')} AS clean_text FROM raw_messages"


def strip_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message id with its text minus web links; nothing else changes."""
    return _raw(spark, tables_dir).select("message_id", T.strip_links("text").alias("text_without_links"))


STRIP_LINKS_SQL = f"SELECT message_id, {S.strip_links('text')} AS text_without_links FROM raw_messages"


def strip_special_characters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message id with its text reduced to ASCII letters, digits, '@' and white space."""
    return _raw(spark, tables_dir).select("message_id", T.strip_special_characters("text").alias("text_kept"))


STRIP_SPECIAL_CHARACTERS_SQL = f"SELECT message_id, {S.strip_special('text')} AS text_kept FROM raw_messages"


def inbound_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows sent by customers, all seven columns unchanged."""
    return C.inbound_rows(_raw(spark, tables_dir))


INBOUND_MESSAGES_SQL = f"SELECT * FROM raw_messages WHERE {S.is_true('inbound')}"


def author_message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row with its author's total row count."""
    raw = _raw(spark, tables_dir).select("message_id", "author_id")
    return C.with_author_counts(raw).select("message_id", "author_id", "author_message_count")


AUTHOR_MESSAGE_COUNTS_SQL = """
SELECT message_id, author_id, count(*) OVER (PARTITION BY author_id) AS author_message_count FROM raw_messages
"""


def brand_candidate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outbound rows of authors with more than five rows in total."""
    raw = _raw(spark, tables_dir).select("message_id", "author_id", "inbound")
    return C.brand_candidate_rows(raw).select("message_id", "author_id", "author_message_count")


BRAND_CANDIDATE_ROWS_SQL = f"""
SELECT message_id, author_id, author_message_count FROM (
  SELECT message_id, author_id, inbound, count(*) OVER (PARTITION BY author_id) AS author_message_count
  FROM raw_messages)
WHERE {S.is_false('inbound')} AND author_message_count > 5
"""


def detect_brand_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors with more than five rows and at least one outbound row, with both counts."""
    return C.brand_authors(_raw(spark, tables_dir)).select("author_id", "message_count", "outbound_count")


DETECT_BRAND_AUTHORS_SQL = f"""
SELECT author_id, count(*) AS message_count,
       count(*) FILTER (WHERE {S.is_false('inbound')}) AS outbound_count
FROM raw_messages GROUP BY author_id
HAVING count(*) > 5 AND count(*) FILTER (WHERE {S.is_false('inbound')}) >= 1
"""


def flag_brand_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row with its parsed direction and whether its author is a brand."""
    raw = _raw(spark, tables_dir).select("message_id", "author_id", "inbound")
    flagged = C.flag_brands(raw)
    return flagged.select("message_id", "author_id", T.parse_flag("inbound").alias("inbound"), "is_brand")


FLAG_BRAND_MESSAGES_SQL = f"""
SELECT r.message_id, r.author_id, {S.flag('r.inbound')} AS inbound, (b.author_id IS NOT NULL) AS is_brand
FROM raw_messages r LEFT JOIN {S.brands()} b ON r.author_id = b.author_id
"""


def curate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inbound customer messages, typed and cleaned, with the brand flag; times may be spelled freely."""
    return C.curate(_raw(spark, tables_dir), parse_time=T.parse_written_time)


CURATE_MESSAGES_SQL = f"SELECT * FROM {S.curated(S.parse_written_time)}"


def order_messages_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated messages numbered in time order with a stable tie-break."""
    curated = C.typed_inbound(_raw(spark, tables_dir)).select("message_id", "author_id", "created_at", "clean_text")
    return C.number_rows(curated, C.time_order(), "seq_no").select(
        "seq_no", "message_id", "author_id", "created_at", "clean_text"
    )


ORDER_MESSAGES_BY_TIME_SQL = f"""
SELECT row_number() OVER (ORDER BY created_at NULLS FIRST, {S.message_id_order('message_id')},
                                   clean_text NULLS FIRST) AS seq_no,
       message_id, author_id, created_at, clean_text
FROM {S.curated()}
"""


def earliest_inbound_messages(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The first `n` curated messages in time order, numbered from 1."""
    curated = C.typed_inbound(_raw(spark, tables_dir)).select("message_id", "author_id", "created_at", "clean_text")
    top = C.earliest(curated, n, C.time_order(), "rank_no")
    return top.select(F.col("rank_no").cast("int"), "message_id", "author_id", "created_at", "clean_text")


EARLIEST_INBOUND_MESSAGES_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY created_at NULLS FIRST, {S.message_id_order('message_id')},
                                        clean_text NULLS FIRST) AS INTEGER) AS rank_no,
         message_id, author_id, created_at, clean_text
  FROM {S.curated()})
WHERE rank_no <= 100
"""


def unknown_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated messages marked 'unknown' when their clean text is null or empty."""
    curated = C.typed_inbound(_raw(spark, tables_dir))
    needs = T.has_text("clean_text")
    return curated.select(
        "message_id",
        "clean_text",
        needs.alias("needs_scoring"),
        F.when(~needs, F.lit("unknown")).alias("category"),
    )


UNKNOWN_GUARD_SQL = f"""
SELECT message_id, clean_text, coalesce(clean_text <> '', false) AS needs_scoring,
       CASE WHEN NOT coalesce(clean_text <> '', false) THEN 'unknown' END AS category
FROM {S.curated()}
"""
