"""Profiles and reports over the raw export, the training labels and the requests.

Every report is one or two aggregations with map-side partial aggregation;
hot authors, categories or repeated bodies collapse inside each task before
anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supportlens.functions import text as T
from supportlens.functions.requests import parse_request
from supportlens.operators import curation as C
from supportlens.operators import labeling as L
from supportlens.operators import sketches as K
from supportlens.operators.joins import attach_by_key
from supportlens.operators.threads import thread_roots
from supportlens.plans import sql_text as S
from supportlens.sources.tables import CATEGORY_TERMS, LABELED_TEXTS, PREDICT_REQUESTS, RAW_MESSAGES, read_table

RAW_COLUMNS = ("message_id", "author_id", "inbound", "created_at", "text", "reply_ids", "in_reply_to")


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RAW_MESSAGES)


def author_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author: counts by direction, unreadable flags, first and last time, brand status."""
    raw = _raw(spark, tables_dir)
    flag = T.parse_flag("inbound")
    when = T.parse_time("created_at")
    prof = raw.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(F.coalesce(flag, F.lit(False))).alias("n_inbound"),
        F.count_if(F.coalesce(~flag, F.lit(False))).alias("n_outbound"),
        F.count_if(flag.isNull()).alias("n_unreadable"),
        F.min(when).alias("first_at"),
        F.max(when).alias("last_at"),
    )
    is_brand = (
        F.col("author_id").isNotNull()
        & (F.col("n_messages") > C.BRAND_THRESHOLD)
        & (F.col("n_outbound") >= 1)
    )
    return prof.withColumn("is_brand", is_brand)


AUTHOR_ACTIVITY_SUMMARY_SQL = f"""
SELECT author_id, count(*) AS n_messages,
       count(*) FILTER (WHERE {S.flag('inbound')}) AS n_inbound,
       count(*) FILTER (WHERE NOT {S.flag('inbound')}) AS n_outbound,
       count(*) FILTER (WHERE {S.flag('inbound')} IS NULL) AS n_unreadable,
       min({S.parse_time('created_at')}) AS first_at, max({S.parse_time('created_at')}) AS last_at,
       (author_id IS NOT NULL AND count(*) > 5 AND count(*) FILTER (WHERE NOT {S.flag('inbound')}) >= 1) AS is_brand
FROM raw_messages GROUP BY author_id
"""


def raw_field_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw column: rows, nulls, empty strings and unreadable values, in one scan."""
    raw = _raw(spark, tables_dir)
    aggs = []
    for c in RAW_COLUMNS:
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__null"),
            F.count_if(F.col(c) == "").alias(f"{c}__empty"),
        ]
    aggs += [
        F.count_if(F.col("inbound").isNotNull() & T.parse_flag("inbound").isNull()).alias("inbound__bad"),
        F.count_if(T.time_is_unreadable("created_at")).alias("created_at__bad"),
        F.count(F.lit(1)).alias("__rows"),
    ]
    totals = raw.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("__rows").alias("n_rows"),
            F.col(f"{c}__null").alias("n_null"),
            F.col(f"{c}__empty").alias("n_empty"),
            (F.col(f"{c}__bad") if c in ("inbound", "created_at") else F.lit(None).cast("bigint")).alias(
                "n_unreadable"
            ),
        )
        for c in RAW_COLUMNS
    ]
    return totals.select(F.inline(F.array(*rows)))


RAW_FIELD_VALIDITY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    f"count(*) FILTER (WHERE {c} = '') AS n_empty, "
    + (
        f"count(*) FILTER (WHERE inbound IS NOT NULL AND {S.flag('inbound')} IS NULL)"
        if c == "inbound"
        else f"count(*) FILTER (WHERE created_at IS NOT NULL AND {S.parse_time('created_at')} IS NULL)"
        if c == "created_at"
        else "CAST(NULL AS BIGINT)"
    )
    + f" AS n_unreadable FROM raw_messages"
    for c in RAW_COLUMNS
)


def duplicate_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message ids on more than one row: rows carrying each and how many distinct versions.

    Identical rows collapse in the first aggregation, inside each task, so a
    message repeated a million times costs one partial count per task.
    """
    raw = _raw(spark, tables_dir)
    versions = raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return (
        versions.groupBy("message_id")
        .agg(F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
        .where(F.col("n_rows") > 1)
    )


DUPLICATE_MESSAGE_REPORT_SQL = """
SELECT message_id, sum(copies)::BIGINT AS n_rows, count(*) AS n_versions FROM (
  SELECT message_id, count(*) AS copies FROM raw_messages
  GROUP BY message_id, author_id, inbound, created_at, text, reply_ids, in_reply_to)
GROUP BY message_id HAVING sum(copies) > 1
"""


def daily_inbound_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated messages per UTC day, those from brand accounts, and distinct authors."""
    curated = C.curate(_raw(spark, tables_dir)).select("author_id", "created_at", "is_brand")
    return curated.groupBy(T.utc_date("created_at").alias("utc_date")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if("is_brand").alias("n_from_brands"),
        F.count_distinct("author_id").alias("n_authors"),
    )


DAILY_INBOUND_VOLUME_SQL = f"""
SELECT CAST(created_at AS DATE) AS utc_date, count(*) AS n_messages,
       count(*) FILTER (WHERE is_brand) AS n_from_brands, count(DISTINCT author_id) AS n_authors
FROM {S.curated()} GROUP BY 1
"""


def brand_daily_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outbound replies per brand account and UTC day, and how many answer a message."""
    raw = _raw(spark, tables_dir)
    per_day = (
        raw.where(T.flag_is_false("inbound"))
        .groupBy("author_id", T.utc_date(T.parse_time("created_at")).alias("utc_date"))
        .agg(
            F.count(F.lit(1)).alias("n_replies"),
            F.count_if(F.col("in_reply_to").isNotNull()).alias("n_answering"),
        )
    )
    brands = C.brand_authors(raw).where(F.col("author_id").isNotNull()).select("author_id")
    return attach_by_key(per_day, brands, "author_id", how="left_semi").select(
        "author_id", "utc_date", "n_replies", "n_answering"
    )


BRAND_DAILY_REPLIES_SQL = f"""
SELECT author_id, CAST({S.parse_time('created_at')} AS DATE) AS utc_date, count(*) AS n_replies,
       count(in_reply_to) AS n_answering
FROM raw_messages WHERE {S.is_false('inbound')} AND author_id IN (SELECT author_id FROM {S.brands()})
GROUP BY 1, 2
"""


def label_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training labels per category: rows, distinct messages and share of rows."""
    labeled = read_table(spark, tables_dir, LABELED_TEXTS)
    counts = labeled.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("message_id").alias("n_messages")
    )
    return counts.select("*", (F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy())).alias("share"))


LABEL_CLASS_BALANCE_SQL = """
SELECT category, count(*) AS n_rows, count(DISTINCT message_id) AS n_messages,
       count(*) / sum(count(*)) OVER () AS share
FROM labeled_texts GROUP BY category
"""


def top_terms_per_category(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The `k` most frequent words of each category's training texts, ties by word.

    Filtering on the row number lets Spark keep only each task's own top `k`
    per category before the final ranking shuffle.
    """
    labeled = read_table(spark, tables_dir, LABELED_TEXTS)
    counts = (
        labeled.select("category", F.explode(T.tokens("clean_text")).alias("term"))
        .groupBy("category", "term")
        .agg(F.count(F.lit(1)).alias("n_occurrences"))
    )
    rank = F.row_number().over(Window.partitionBy("category").orderBy(F.desc("n_occurrences"), F.asc("term")))
    return (
        counts.select("category", rank.alias("rank_no"), "term", "n_occurrences")
        .where(F.col("rank_no") <= k)
        .select("category", F.col("rank_no").cast("int"), "term", "n_occurrences")
    )


TOP_TERMS_PER_CATEGORY_SQL = f"""
SELECT category, CAST(rank_no AS INTEGER) AS rank_no, term, n_occurrences FROM (
  SELECT category, term, n_occurrences,
         row_number() OVER (PARTITION BY category ORDER BY n_occurrences DESC, term) AS rank_no
  FROM (SELECT category, term, count(*) AS n_occurrences FROM (
          SELECT category, unnest({S.tokens('clean_text')}) AS term FROM labeled_texts)
        GROUP BY ALL))
WHERE rank_no <= 20
"""


def truncation_report(spark: SparkSession, tables_dir: str, lengths: tuple[int, ...] = (128, 512)) -> DataFrame:
    """Per sequence length: training texts that would lose tokens to truncation."""
    labeled = read_table(spark, tables_dir, LABELED_TEXTS)
    n = F.size(T.tokens("clean_text"))
    aggs = [F.count(F.lit(1)).alias("n_texts"), F.max(n).cast("bigint").alias("max_tokens")]
    aggs += [F.count_if(n > L - 2).alias(f"over_{L}") for L in lengths]
    totals = labeled.agg(*aggs)
    rows = [
        F.struct(
            F.lit(L).alias("max_length"),
            F.col("n_texts"),
            F.col(f"over_{L}").alias("n_truncated"),
            F.col("max_tokens"),
            (F.col(f"over_{L}") / F.col("n_texts")).alias("share_truncated"),
        )
        for L in lengths
    ]
    return totals.select(F.inline(F.array(*rows)))


TRUNCATION_REPORT_SQL = " UNION ALL ".join(
    f"SELECT {L} AS max_length, count(*) AS n_texts, "
    f"count(*) FILTER (WHERE len({S.tokens('clean_text')}) > {L - 2}) AS n_truncated, "
    f"max(len({S.tokens('clean_text')}))::BIGINT AS max_tokens, "
    f"count(*) FILTER (WHERE len({S.tokens('clean_text')}) > {L - 2}) / count(*) AS share_truncated "
    f"FROM labeled_texts"
    for L in (128, 512)
)


def validate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request: valid or not, its decoded text, and the reason for a rejection."""
    requests = read_table(spark, tables_dir, PREDICT_REQUESTS)
    return requests.select("request_id", parse_request(F.col("payload")).alias("r")).select(
        "request_id", "r.valid", "r.text", "r.reason"
    )


def _json_sql(p: str, path: str = "") -> str:
    """DuckDB JSON type of `p` (or of `path` inside it), null for malformed JSON."""
    call = f"json_type({p}, '{path}')" if path else f"json_type({p})"
    return f"(CASE WHEN coalesce(json_valid({p}), false) THEN {call} END)"


def _valid_sql(p: str) -> str:
    return f"coalesce({_json_sql(p)} = 'OBJECT' AND {_json_sql(p, '$.text')} = 'VARCHAR', false)"


_REASON_SQL = f"""CASE WHEN payload IS NULL THEN 'payload is null'
  WHEN trim(payload) = '' THEN 'payload is empty'
  WHEN NOT coalesce(json_valid(payload), false) THEN 'payload is not valid JSON'
  WHEN {_json_sql('payload')} <> 'OBJECT' THEN 'top level is not a JSON object'
  WHEN {_json_sql('payload', '$.text')} IS NULL THEN 'no ''text'' key'
  WHEN {_json_sql('payload', '$.text')} <> 'VARCHAR' THEN '''text'' is not a string' END"""

VALIDATE_REQUESTS_SQL = f"""
SELECT request_id, {_valid_sql('payload')} AS valid,
       CASE WHEN {_valid_sql('payload')} THEN json_extract_string(payload, '$.text') END AS text,
       {_REASON_SQL} AS reason
FROM predict_requests
"""


def request_retry_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request bodies sent more than once, with first and last request id and validity."""
    requests = read_table(spark, tables_dir, PREDICT_REQUESTS).where(F.col("payload").isNotNull())
    repeated = (
        requests.groupBy("payload")
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            F.min("request_id").alias("first_request_id"),
            F.max("request_id").alias("last_request_id"),
        )
        .where(F.col("n_requests") > 1)
    )
    return repeated.withColumn("valid", parse_request(F.col("payload"))["valid"])


REQUEST_RETRY_REPORT_SQL = f"""
SELECT payload, count(*) AS n_requests, min(request_id) AS first_request_id, max(request_id) AS last_request_id,
       {_valid_sql('payload')} AS valid
FROM predict_requests WHERE payload IS NOT NULL GROUP BY payload HAVING count(*) > 1
"""


def approx_distinct_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct authors (HyperLogLog++, 1% standard error)."""
    return K.approx_distinct(_raw(spark, tables_dir), "author_id").select(
        F.col("approx_distinct").alias("approx_authors")
    )


def approx_daily_distinct_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct authors per UTC day (HyperLogLog++, 1% standard error)."""
    raw = _raw(spark, tables_dir)
    day = T.utc_date(T.parse_time("created_at"))
    return (
        raw.select(day.alias("utc_date"), "author_id")
        .where(F.col("utc_date").isNotNull())
        .groupBy("utc_date")
        .agg(F.approx_count_distinct("author_id", 0.01).cast("double").alias("approx_authors"))
    )


def approx_author_volume_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantiles of messages per author within a rank error of 1/10,000 of the authors."""
    per_author = (
        _raw(spark, tables_dir)
        .where(F.col("author_id").isNotNull())
        .groupBy("author_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return K.approx_quantiles(per_author, "n", (0.5, 0.9, 0.99, 1.0)).select(
        "q", F.col("value").cast("bigint").alias("approx_count")
    )


def approx_heavy_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors writing at least 1% of all rows, from a frequent-items sketch."""
    return K.heavy_hitters(_raw(spark, tables_dir).select("author_id"), "author_id", share=0.01)


def first_responses(raw: DataFrame) -> DataFrame:
    """Per customer message answered by a brand: message_id, the first replying brand
    (author_id), asked_at, the message's clean text and the seconds to that reply.

    A customer message is an inbound message id with a readable time (its earliest, and
    its smallest clean text, when repeated); a reply is an outbound row of a brand account
    naming it in `in_reply_to` with a readable time not before the message's, and the
    first reply is the earliest. Before the join, messages are reduced to one row per id
    and replies to one row per message and reply time.
    """
    when = T.parse_time("created_at")
    asked = (
        raw.where(T.flag_is_true("inbound") & when.isNotNull())
        .groupBy("message_id")
        .agg(F.min(when).alias("asked_at"), F.min(T.clean_text("text")).alias("clean_text"))
    )
    brands = C.brand_authors(raw).where(F.col("author_id").isNotNull()).select("author_id", "message_count")
    replies = raw.where(T.flag_is_false("inbound") & F.col("in_reply_to").isNotNull() & when.isNotNull()).select(
        "author_id", F.col("in_reply_to").alias("message_id"), when.alias("replied_at")
    )
    brand_replies = attach_by_key(replies, brands, "author_id", how="left_semi", weight="message_count")
    timed = brand_replies.groupBy("message_id", "replied_at").agg(F.min("author_id").alias("author_id"))
    first = (
        timed.join(asked, "message_id")
        .where(F.col("replied_at") >= F.col("asked_at"))
        .groupBy("message_id", "asked_at", "clean_text")
        .agg(F.min("replied_at").alias("replied_at"), F.min_by("author_id", "replied_at").alias("author_id"))
    )
    return first.select(
        "message_id",
        "author_id",
        "asked_at",
        "clean_text",
        (F.unix_timestamp("replied_at") - F.unix_timestamp("asked_at")).alias("seconds"),
    )


def _wait_summary() -> list:
    return [
        F.count(F.lit(1)).alias("n_answered"),
        F.avg("seconds").alias("mean_seconds"),
        F.percentile_approx("seconds", 0.5, 10_000).alias("median_seconds"),
        F.percentile_approx("seconds", 0.9, 10_000).alias("p90_seconds"),
    ]


def brand_first_response_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fast brands answer: per brand and UTC day of the customer message, the messages
    that got a brand reply and the seconds to the first reply (mean, median, 90th percentile).

    The percentiles come from bounded-memory summaries (rank error 1/10,000 per group).
    """
    answered = first_responses(_raw(spark, tables_dir))
    return answered.groupBy("author_id", T.utc_date("asked_at").alias("utc_date")).agg(*_wait_summary())


def response_time_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which topics wait longest: per seed-term category of the customer message, the
    messages a brand answered and the seconds to the first reply (mean, median, 90th percentile)."""
    candidates = L.load_candidates(read_table(spark, tables_dir, CATEGORY_TERMS))
    answered = L.classify(first_responses(_raw(spark, tables_dir)), candidates)
    return answered.groupBy("category").agg(*_wait_summary())


# Per answered customer message: the first brand reply's author, the day asked, the seed-term
# category of the message and the wait in seconds.
FIRST_RESPONSE_SECONDS_SQL = f"""
WITH asked AS (SELECT message_id, min({S.parse_time('created_at')}) AS asked_at, min({S.clean('text')}) AS clean_text
               FROM raw_messages
               WHERE {S.is_true('inbound')} AND {S.parse_time('created_at')} IS NOT NULL GROUP BY 1),
     rep AS (SELECT author_id, in_reply_to AS message_id, {S.parse_time('created_at')} AS replied_at FROM raw_messages
             WHERE {S.is_false('inbound')} AND in_reply_to IS NOT NULL AND {S.parse_time('created_at')} IS NOT NULL
               AND author_id IN (SELECT author_id FROM {S.brands()})),
     fr AS (SELECT message_id, min(replied_at) AS replied_at, arg_min(author_id, (replied_at, author_id)) AS author_id
            FROM rep JOIN asked USING (message_id) WHERE replied_at >= asked_at GROUP BY 1)
SELECT author_id, CAST(asked_at AS DATE) AS utc_date, {S.keyword_category('clean_text')} AS category,
       epoch(replied_at) - epoch(asked_at) AS seconds
FROM asked JOIN fr USING (message_id)
"""


def conversation_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reply threads rebuilt from `in_reply_to` chains, one row per thread.

    thread_id is the id of the chain's first message present in the export;
    the thread counts its distinct message ids, distinct authors, messages by
    brand accounts, first and last readable time, and whether a brand account
    wrote any message after the first.
    """
    raw = _raw(spark, tables_dir)
    roots = thread_roots(raw)
    per_message = raw.groupBy("message_id").agg(
        F.min("author_id").alias("author_id"), F.min(T.parse_time("created_at")).alias("created_at")
    )
    brands = (
        C.brand_authors(raw)
        .where(F.col("author_id").isNotNull())
        .select("author_id", "message_count", F.lit(True).alias("is_brand"))
    )
    flagged = attach_by_key(per_message, brands, "author_id", how="left", weight="message_count").withColumn(
        "is_brand", F.coalesce(F.col("is_brand"), F.lit(False))
    )
    members = flagged.join(roots, "message_id")
    return members.groupBy(F.col("root").alias("thread_id")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_distinct("author_id").alias("n_authors"),
        F.count_if("is_brand").alias("n_brand_messages"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
        F.coalesce(F.bool_or(F.col("is_brand") & (F.col("message_id") != F.col("root"))), F.lit(False)).alias(
            "brand_answered"
        ),
    )


CONVERSATION_THREADS_SQL = f"""
WITH RECURSIVE
  links AS (SELECT message_id, min(in_reply_to) AS p FROM raw_messages GROUP BY 1),
  nodes AS (SELECT l.message_id, CASE WHEN k.message_id IS NOT NULL THEN l.p END AS parent
            FROM links l LEFT JOIN (SELECT DISTINCT message_id FROM raw_messages) k ON k.message_id = l.p),
  walk(message_id, cur, depth) AS (
    SELECT message_id, message_id, 0 FROM nodes
    UNION ALL
    SELECT w.message_id, n.parent, w.depth + 1 FROM walk w JOIN nodes n ON n.message_id = w.cur
    WHERE n.parent IS NOT NULL AND w.depth < 64),
  -- A chain still going after 64 steps is in a cycle by then; its later steps pass every id of it.
  roots AS (SELECT message_id, CASE WHEN max(depth) < 64 THEN arg_max(cur, depth)
                                    ELSE min(cur) FILTER (WHERE depth >= 32) END AS root FROM walk GROUP BY 1),
  msg AS (SELECT message_id, min(author_id) AS author_id, min({S.parse_time('created_at')}) AS t
          FROM raw_messages GROUP BY 1),
  flagged AS (SELECT m.*, (b.author_id IS NOT NULL) AS is_brand FROM msg m LEFT JOIN {S.brands()} b USING (author_id))
SELECT r.root AS thread_id, count(*) AS n_messages, count(DISTINCT f.author_id) AS n_authors,
       count(*) FILTER (WHERE f.is_brand) AS n_brand_messages, min(f.t) AS first_at, max(f.t) AS last_at,
       coalesce(bool_or(f.is_brand AND f.message_id <> r.root), false) AS brand_answered
FROM roots r JOIN flagged f USING (message_id) GROUP BY 1
"""


# The first @handle in a message: letters, digits and '_'.
MENTION_PATTERN = r"@([A-Za-z0-9_]+)"
FIRST_HANDLE_SQL = f"lower(nullif(regexp_extract(text, '{MENTION_PATTERN}', 1), ''))"


def first_handle() -> Column:
    """The first @handle of a message in lower case, as customers spell handles either way."""
    return F.lower(F.nullif(F.regexp_extract("text", MENTION_PATTERN, 1), F.lit("")))


def brand_handles(raw: DataFrame, name: str) -> DataFrame:
    """Ids of brand accounts in lower case, one row each, in column `name`, with their `message_count`.

    What a brand writes is taken as a measure of how often it is mentioned.
    """
    brands = C.brand_authors(raw).where(F.col("author_id").isNotNull())
    return brands.groupBy(F.lower("author_id").alias(name)).agg(F.sum("message_count").alias("message_count"))


def unanswered_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per brand mentioned and UTC day: customer messages, those the brand answered, and the rest.

    A customer message is an inbound message id; its mentioned brand is the first
    @handle in its text when that handle is a brand account's id, whatever the case
    of its letters; `author_id` is that id in lower case. It is answered
    when that brand wrote an outbound row naming it in `in_reply_to`. Repeated ids
    count once (smallest handle, earliest readable time).
    """
    raw = _raw(spark, tables_dir)
    messages = (
        raw.where(T.flag_is_true("inbound"))
        .groupBy("message_id")
        .agg(F.min(first_handle()).alias("author_id"), F.min(T.parse_time("created_at")).alias("created_at"))
    )
    brands = brand_handles(raw, "author_id")
    mentioned = attach_by_key(messages, brands, "author_id", how="left_semi", weight="message_count")
    answers = (
        raw.where(T.flag_is_false("inbound") & F.col("in_reply_to").isNotNull())
        .select(F.col("in_reply_to").alias("message_id"), F.lower("author_id").alias("author_id"), F.lit(True).alias("answered"))
        .distinct()
    )
    joined = mentioned.join(answers, ["message_id", "author_id"], "left")
    return (
        joined.groupBy("author_id", T.utc_date("created_at").alias("utc_date"))
        .agg(F.count(F.lit(1)).alias("n_messages"), F.count_if(F.col("answered")).alias("n_answered"))
        .withColumn("n_unanswered", F.col("n_messages") - F.col("n_answered"))
        .withColumn("share_unanswered", F.col("n_unanswered") / F.col("n_messages"))
    )


UNANSWERED_BY_BRAND_SQL = f"""
WITH m AS (SELECT message_id, min({FIRST_HANDLE_SQL}) AS author_id,
                  min({S.parse_time('created_at')}) AS created_at
           FROM raw_messages WHERE {S.is_true('inbound')} GROUP BY 1),
     a AS (SELECT DISTINCT in_reply_to AS message_id, lower(author_id) AS author_id FROM raw_messages
           WHERE {S.is_false('inbound')} AND in_reply_to IS NOT NULL)
SELECT m.author_id, CAST(m.created_at AS DATE) AS utc_date, count(*) AS n_messages,
       count(a.message_id) AS n_answered, count(*) - count(a.message_id) AS n_unanswered,
       (count(*) - count(a.message_id)) / count(*) AS share_unanswered
FROM m LEFT JOIN a ON a.message_id = m.message_id AND a.author_id = m.author_id
WHERE m.author_id IN (SELECT lower(author_id) FROM {S.brands()})
GROUP BY 1, 2
"""


def brand_reply_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customer messages each brand leaves waiting, hour by hour.

    Per brand mentioned first in a customer message and UTC hour with activity:
    n_asked (messages asked that hour), n_answered (messages whose first reply
    by that brand came that hour) and backlog (asked so far minus answered so
    far, at the end of the hour). Messages and replies need readable times, and
    a reply dated before its message is no answer. `author_id` is in lower case.
    Each message adds one row when asked and one when answered, and the
    running sum is over one brand's hours, so no step grows with wait times.
    """
    raw = _raw(spark, tables_dir)
    when = T.parse_time("created_at")
    asked = (
        raw.where(T.flag_is_true("inbound") & when.isNotNull())
        .groupBy("message_id")
        .agg(F.min(first_handle()).alias("author_id"), F.min(when).alias("asked_at"))
    )
    brands = brand_handles(raw, "author_id")
    asked = attach_by_key(asked, brands, "author_id", how="left_semi", weight="message_count")
    replies = (
        raw.where(T.flag_is_false("inbound") & F.col("in_reply_to").isNotNull() & when.isNotNull())
        .select(F.col("in_reply_to").alias("message_id"), F.lower("author_id").alias("author_id"), when.alias("replied_at"))
        .distinct()
    )
    answered = asked.join(replies, ["message_id", "author_id"]).where(F.col("replied_at") >= F.col("asked_at"))
    answered = answered.groupBy("message_id", "author_id").agg(F.min("replied_at").alias("replied_at"))
    events = asked.select("author_id", T.utc_hour("asked_at").alias("hour"), F.lit(1).alias("a"), F.lit(0).alias("r"))
    events = events.unionByName(
        answered.select("author_id", T.utc_hour("replied_at").alias("hour"), F.lit(0).alias("a"), F.lit(1).alias("r"))
    )
    hourly = events.groupBy("author_id", "hour").agg(
        F.sum("a").cast("bigint").alias("n_asked"), F.sum("r").cast("bigint").alias("n_answered")
    )
    so_far = Window.partitionBy("author_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return hourly.withColumn("backlog", F.sum(F.col("n_asked") - F.col("n_answered")).over(so_far))


BRAND_REPLY_BACKLOG_SQL = f"""
WITH m AS (SELECT message_id, min({FIRST_HANDLE_SQL}) AS author_id,
                  min({S.parse_time('created_at')}) AS asked_at
           FROM raw_messages WHERE {S.is_true('inbound')} AND {S.parse_time('created_at')} IS NOT NULL GROUP BY 1),
     asked AS (SELECT * FROM m WHERE author_id IN (SELECT lower(author_id) FROM {S.brands()})),
     r AS (SELECT in_reply_to AS message_id, lower(author_id) AS author_id, {S.parse_time('created_at')} AS replied_at
           FROM raw_messages WHERE {S.is_false('inbound')} AND in_reply_to IS NOT NULL),
     rep AS (SELECT message_id, author_id, min(replied_at) AS replied_at FROM r JOIN asked USING (message_id, author_id)
             WHERE replied_at >= asked_at GROUP BY 1, 2),
     ev AS (SELECT author_id, date_trunc('hour', asked_at) AS hour, 1 AS a, 0 AS r FROM asked
            UNION ALL
            SELECT a.author_id, date_trunc('hour', r.replied_at), 0, 1 FROM asked a JOIN rep r USING (message_id, author_id)),
     h AS (SELECT author_id, hour, sum(a)::BIGINT AS n_asked, sum(r)::BIGINT AS n_answered FROM ev GROUP BY 1, 2)
SELECT author_id, hour, n_asked, n_answered,
       sum(n_asked - n_answered) OVER (PARTITION BY author_id ORDER BY hour
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS backlog
FROM h
"""


def _week_start(day):
    """Monday of the week of a date."""
    return F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)))


def repeat_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often customers have to write again before a brand answers.

    A contact is a customer (author of inbound messages) and the brand their
    messages mention first. Its first message is the earliest (readable time,
    smallest id on ties); the contact repeats when the customer wrote to the
    same brand again after it and before that brand's first reply to it (or
    at all, when the brand never replied; a reply dated before the message is
    none). Per brand (in lower case) and UTC week (Monday) of the first
    message: n_contacts, n_repeat and share_repeat.

    Every step is an aggregate per message or per contact; the one join of
    messages to their contact splits out contacts with very many messages.
    """
    raw = _raw(spark, tables_dir)
    when = T.parse_time("created_at")
    per_message = (
        raw.where(T.flag_is_true("inbound") & when.isNotNull() & F.col("author_id").isNotNull())
        .groupBy("message_id")
        .agg(F.min("author_id").alias("customer"), F.min(first_handle()).alias("brand"), F.min(when).alias("asked_at"))
    )
    brands = brand_handles(raw, "brand")
    messages = attach_by_key(per_message, brands, "brand", how="left_semi", weight="message_count").withColumn(
        "contact", F.struct("customer", "brand")
    )
    firsts = messages.groupBy("contact").agg(
        F.min("asked_at").alias("first_at"),
        F.min_by("message_id", F.struct("asked_at", "message_id")).alias("first_message"),
        F.count(F.lit(1)).alias("n_messages"),
    )
    replies = (
        raw.where(T.flag_is_false("inbound") & F.col("in_reply_to").isNotNull() & when.isNotNull())
        .select(F.col("in_reply_to").alias("first_message"), F.lower("author_id").alias("brand"), when.alias("replied_at"))
        .distinct()
    )
    answers = (
        (firsts["first_message"] == replies["first_message"])
        & (firsts["contact.brand"] == replies["brand"])
        & (replies["replied_at"] >= firsts["first_at"])
    )
    contacts = (
        firsts.join(replies, answers, "left")
        .groupBy("contact", "first_at", "n_messages")
        .agg(F.min("replied_at").alias("replied_at"))
    )
    followed = attach_by_key(messages.select("contact", "asked_at"), contacts, "contact", how="inner", weight="n_messages")
    repeated = (
        followed.where(
            (F.col("asked_at") > F.col("first_at"))
            & (F.col("replied_at").isNull() | (F.col("asked_at") < F.col("replied_at")))
        )
        .select("contact")
        .distinct()
        .withColumn("repeat", F.lit(True))
    )
    flagged = contacts.join(repeated, "contact", "left")
    return (
        flagged.groupBy(F.col("contact.brand").alias("author_id"), _week_start(T.utc_date("first_at")).alias("week_start"))
        .agg(F.count(F.lit(1)).alias("n_contacts"), F.count_if(F.col("repeat")).alias("n_repeat"))
        .withColumn("share_repeat", F.col("n_repeat") / F.col("n_contacts"))
    )


REPEAT_CONTACTS_SQL = f"""
WITH m AS (SELECT message_id, min(author_id) AS customer,
                  min({FIRST_HANDLE_SQL}) AS brand,
                  min({S.parse_time('created_at')}) AS asked_at
           FROM raw_messages
           WHERE {S.is_true('inbound')} AND {S.parse_time('created_at')} IS NOT NULL AND author_id IS NOT NULL
           GROUP BY 1),
     msgs AS (SELECT * FROM m WHERE brand IN (SELECT lower(author_id) FROM {S.brands()})),
     f AS (SELECT customer, brand, min(asked_at) AS first_at, arg_min(message_id, (asked_at, message_id)) AS first_message
           FROM msgs GROUP BY 1, 2),
     r AS (SELECT in_reply_to AS first_message, lower(author_id) AS brand, {S.parse_time('created_at')} AS replied_at
           FROM raw_messages WHERE {S.is_false('inbound')} AND in_reply_to IS NOT NULL),
     rep AS (SELECT first_message, brand, min(replied_at) AS replied_at FROM r JOIN f USING (first_message, brand)
             WHERE replied_at >= first_at GROUP BY 1, 2),
     c AS (SELECT f.*, rep.replied_at FROM f LEFT JOIN rep USING (first_message, brand)),
     flagged AS (SELECT c.*, EXISTS (SELECT 1 FROM msgs x WHERE x.customer = c.customer AND x.brand = c.brand
                                     AND x.asked_at > c.first_at
                                     AND (c.replied_at IS NULL OR x.asked_at < c.replied_at)) AS repeat
                 FROM c)
SELECT brand AS author_id,
       CAST(CAST(first_at AS DATE) - ((dayofweek(CAST(first_at AS DATE)) + 6) % 7) * INTERVAL 1 DAY AS DATE) AS week_start,
       count(*) AS n_contacts, count(*) FILTER (WHERE repeat) AS n_repeat,
       count(*) FILTER (WHERE repeat) / count(*) AS share_repeat
FROM flagged GROUP BY 1, 2
"""
