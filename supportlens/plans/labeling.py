"""Seed-term labeling jobs: scores, winning labels, probabilities and daily topic counts.

The seed-term scorer stands in for a pretrained entailment model, which is
not available offline; it scores each candidate by counting its seed words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supportlens.functions import scores as SC
from supportlens.functions import text as T
from supportlens.operators import curation as C
from supportlens.operators import labeling as L
from supportlens.plans import sql_text as S
from supportlens.sources.files import write_table
from supportlens.sources.tables import CATEGORY_TERMS, LABELED_TEXTS, RAW_MESSAGES, read_table
from supportlens.workspace import scratch_path


def _candidates(spark: SparkSession, tables_dir: str) -> L.Candidates:
    return L.load_candidates(read_table(spark, tables_dir, CATEGORY_TERMS))


def keyword_label_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per curated message with text and per candidate: the seed-term match count."""
    curated = C.typed_inbound(read_table(spark, tables_dir, RAW_MESSAGES)).select("message_id", "clean_text")
    return L.scores_long(curated, _candidates(spark, tables_dir)).select(
        "message_id", "category", F.col("label_order").cast("int"), "score"
    )


KEYWORD_LABEL_SCORES_SQL = f"""
SELECT message_id, category, CAST(label_order AS INTEGER) AS label_order, score
FROM {S.keyword_scores(S.curated(), 'clean_text', 'm.message_id')}
"""


def label_messages_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label every curated message by seed terms and write the labeled table."""
    curated = C.typed_inbound(read_table(spark, tables_dir, RAW_MESSAGES)).select("message_id", "clean_text")
    labeled = L.classify(curated, _candidates(spark, tables_dir))
    return write_table(labeled, scratch_path(spark, "labeled_messages"))


LABEL_MESSAGES_KEYWORD_SQL = f"""
SELECT message_id, clean_text, {S.keyword_category('clean_text')} AS category FROM {S.curated()}
"""


def label_messages_default_candidates(spark: SparkSession, tables_dir: str, names: Sequence[str] | None = None) -> DataFrame:
    """Label every curated message with the categories in `names`, or the default ones, and write the labeled table."""
    curated = C.typed_inbound(read_table(spark, tables_dir, RAW_MESSAGES)).select("message_id", "clean_text")
    return write_table(L.classify(curated, L.named_candidates(names)), scratch_path(spark, "labeled_messages"))


_DEFAULT_TERMS = [(name, [] if name == "other" else name.split()) for name in L.DEFAULT_NAMES]

LABEL_MESSAGES_DEFAULT_CANDIDATES_SQL = f"""
WITH category_terms(category, label_order, seed_terms) AS (
  VALUES {", ".join(f"('{name}', {k}, {terms}::VARCHAR[])" for k, (name, terms) in enumerate(_DEFAULT_TERMS))})
SELECT message_id, clean_text, {S.keyword_category('clean_text')} AS category FROM {S.curated()}
"""


def label_earliest_sample(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """Label only the earliest `n` curated messages and write them as the labeled table."""
    curated = C.typed_inbound(read_table(spark, tables_dir, RAW_MESSAGES)).select(
        "message_id", "created_at", "clean_text"
    )
    sample = C.earliest(curated, n, C.time_order(), "rank_no")
    labeled = L.classify(sample, _candidates(spark, tables_dir)).select(
        F.col("rank_no").cast("int"), "message_id", "created_at", "clean_text", "category"
    )
    return write_table(labeled, scratch_path(spark, "labeled_sample"))


LABEL_EARLIEST_SAMPLE_SQL = f"""
SELECT rank_no, message_id, created_at, clean_text, {S.keyword_category('clean_text')} AS category FROM (
  SELECT CAST(row_number() OVER (ORDER BY created_at NULLS FIRST, {S.message_id_order('message_id')},
                                        clean_text NULLS FIRST) AS INTEGER) AS rank_no,
         message_id, created_at, clean_text
  FROM {S.curated()})
WHERE rank_no <= 100
"""


def _scored_labeled(spark: SparkSession, tables_dir: str):
    candidates = _candidates(spark, tables_dir)
    labeled = read_table(spark, tables_dir, LABELED_TEXTS).select("message_id", "clean_text")
    scored = labeled.where(T.has_text("clean_text")).select(
        "message_id", L.keyword_scores(F.col("clean_text"), candidates).alias("scores")
    )
    return scored, candidates


def top_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per labeled text: the best seed-term category and its score."""
    scored, candidates = _scored_labeled(spark, tables_dir)
    return scored.select(
        "message_id",
        SC.pick(candidates.names, SC.argmax(F.col("scores"))).alias("top_category"),
        F.array_max("scores").alias("top_score"),
    )


def _labeled_scores_sql() -> str:
    numbered = "(SELECT *, row_number() OVER () AS rid FROM labeled_texts)"
    return S.keyword_scores(numbered, "clean_text", "m.message_id, m.clean_text, m.rid")


TOP_LABEL_SQL = f"""
SELECT message_id, arg_max(category, score * 1000000 - label_order) AS top_category, max(score) AS top_score
FROM {_labeled_scores_sql()} GROUP BY rid, message_id
"""


def softmax_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per labeled text: the softmax of its seed-term scores, in label order."""
    scored, _ = _scored_labeled(spark, tables_dir)
    return scored.select("message_id", SC.softmax(F.col("scores")).alias("probabilities"))


SOFTMAX_PROBABILITIES_SQL = f"""
SELECT message_id, list(e / total ORDER BY label_order) AS probabilities FROM (
  SELECT *, sum(e) OVER (PARTITION BY rid) AS total FROM (
    SELECT *, exp(score - max(score) OVER (PARTITION BY rid)) AS e FROM {_labeled_scores_sql()}))
GROUP BY rid, message_id
"""


def _winner(scored: DataFrame, candidates: L.Candidates) -> DataFrame:
    probs = SC.softmax(F.col("scores"))
    class_id = SC.argmax(probs)
    return scored.select(
        "message_id",
        class_id.alias("class_id"),
        SC.pick(candidates.names, class_id).alias("label"),
        SC.round_single_precision(F.array_max(probs)).alias("confidence"),
    )


def keyword_prediction_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per labeled text: winning class id, its label and its rounded confidence."""
    scored, candidates = _scored_labeled(spark, tables_dir)
    return _winner(scored, candidates)


_WINNING_LABEL_SQL = f"""
SELECT rid, message_id,
       CAST(arg_max(label_order, score * 1000000 - label_order) AS INTEGER) AS class_id,
       arg_max(category, score * 1000000 - label_order) AS label,
       round_even(CAST(1.0 / sum(exp(score - mx)) AS FLOAT)::DOUBLE, 3) AS confidence
FROM (SELECT *, max(score) OVER (PARTITION BY rid) AS mx FROM {_labeled_scores_sql()})
GROUP BY rid, message_id
"""

KEYWORD_PREDICTION_CONFIDENCE_SQL = f"SELECT message_id, class_id, label, confidence FROM ({_WINNING_LABEL_SQL})"


def prediction_response_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per labeled text: the prediction endpoint's JSON body for its seed-term prediction."""
    scored, candidates = _scored_labeled(spark, tables_dir)
    win = _winner(scored, candidates)
    return win.select("message_id", SC.response_json(F.col("label"), F.col("confidence")).alias("response"))


PREDICTION_RESPONSE_JSON_SQL = f"""
SELECT message_id, json_object('label', label, 'confidence', confidence)::VARCHAR AS response
FROM ({_WINNING_LABEL_SQL})
"""


def daily_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated messages per UTC day and seed-term category."""
    curated = C.typed_inbound(read_table(spark, tables_dir, RAW_MESSAGES)).select("created_at", "clean_text")
    labeled = L.classify(curated, _candidates(spark, tables_dir))
    return labeled.groupBy(T.utc_date("created_at").alias("utc_date"), "category").agg(
        F.count(F.lit(1)).alias("n_messages")
    )


DAILY_CATEGORY_COUNTS_SQL = f"""
SELECT CAST(created_at AS DATE) AS utc_date, {S.keyword_category('clean_text')} AS category, count(*) AS n_messages
FROM {S.curated()} GROUP BY ALL
"""


def category_mix_by_author_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed-term category shares of curated messages from brand accounts against customers."""
    curated = C.curate(read_table(spark, tables_dir, RAW_MESSAGES)).select("is_brand", "clean_text")
    counts = (
        L.classify(curated, _candidates(spark, tables_dir))
        .groupBy("is_brand", "category")
        .agg(F.count(F.lit(1)).alias("n_messages"))
    )
    per_type = Window.partitionBy("is_brand")
    return counts.select(
        "is_brand", "category", "n_messages", (F.col("n_messages") / F.sum("n_messages").over(per_type)).alias("share")
    )


CATEGORY_MIX_BY_AUTHOR_TYPE_SQL = f"""
SELECT is_brand, category, n_messages, n_messages / sum(n_messages) OVER (PARTITION BY is_brand) AS share FROM (
  SELECT is_brand, {S.keyword_category('clean_text')} AS category, count(*) AS n_messages
  FROM {S.curated()} GROUP BY ALL)
"""


def label_noise_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per training category: rows, rows whose seed-term label differs, and that share.

    A high share points at noisy training labels or at seed terms that miss
    the category's vocabulary; 'unknown' rows agree exactly when their text is
    null or empty.
    """
    candidates = _candidates(spark, tables_dir)
    labeled = read_table(spark, tables_dir, LABELED_TEXTS)
    keyword = L.guarded_category(F.col("clean_text"), candidates)
    return (
        labeled.groupBy("category")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(keyword != F.col("category")).alias("n_disagree"))
        .withColumn("share_disagree", F.col("n_disagree") / F.col("n_rows"))
    )


LABEL_NOISE_REPORT_SQL = f"""
SELECT category, count(*) AS n_rows,
       count(*) FILTER (WHERE {S.keyword_category('clean_text')} <> category) AS n_disagree,
       count(*) FILTER (WHERE {S.keyword_category('clean_text')} <> category) / count(*) AS share_disagree
FROM labeled_texts GROUP BY category
"""
