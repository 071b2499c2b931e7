"""Streaming jobs over the tables: each reads its input as a file stream, runs it to the
end with a checkpoint, and returns what its sinks hold.

The same functions run continuously when started without `available_now`;
here every stream processes what is available and stops, which is how a
scheduled incremental job uses them, and running aggregates are compacted
into a snapshot after each run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlens.operators import features as FE
from supportlens.operators import labeling as L
from supportlens.plans import labeling, reports, sql_text, training
from supportlens.operators import model as M
from supportlens.sources.tables import CATEGORY_TERMS, LABELED_TEXTS, PREDICT_REQUESTS, RAW_MESSAGES, read_table
from supportlens.streaming import jobs as S
from supportlens.workspace import scratch_path


def _stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    schema = read_table(spark, tables_dir, name).schema
    return S.read_stream(spark, os.path.join(tables_dir, "{" + name + ".parquet}"), schema)


def _paths(root: str, name: str) -> S.StreamPaths:
    return S.StreamPaths(sink=f"{root}/{name}", checkpoint=f"{root}/{name}_checkpoint")


def stream_curate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curate raw messages as they stream in; brand flags follow each author's running totals."""
    root = scratch_path(spark, "stream_curate")
    raw = _stream(spark, tables_dir, RAW_MESSAGES)
    rows, authors = _paths(root, "rows"), _paths(root, "authors")
    S.run_all([S.append_to_files(S.curated_rows(raw), rows), S.update_groups(S.author_totals(raw), authors)])
    S.compact_groups(spark, authors.sink, ["author_id"])
    return S.curated_view(spark, rows.sink, authors.sink)


def stream_keyword_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label inbound messages with seed-term categories as they stream in."""
    root = scratch_path(spark, "stream_labels")
    candidates = L.load_candidates(read_table(spark, tables_dir, CATEGORY_TERMS))
    labels = _paths(root, "labeled")
    S.run_all([S.append_to_files(S.keyword_labels(_stream(spark, tables_dir, RAW_MESSAGES), candidates), labels)])
    return spark.read.parquet(labels.sink)


def stream_daily_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-day counts of inbound messages by seed-term category, late rows included."""
    root = scratch_path(spark, "stream_daily_counts")
    candidates = L.load_candidates(read_table(spark, tables_dir, CATEGORY_TERMS))
    counts = _paths(root, "counts")
    raw = _stream(spark, tables_dir, RAW_MESSAGES)
    S.run_all([S.update_groups(S.daily_category_counts(raw, candidates), counts)])
    S.compact_groups(spark, counts.sink, ["utc_date", "category"])
    return S.latest_groups(spark, counts.sink, ["utc_date", "category"])


def stream_validate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate request bodies as they stream in: valid ones to one sink, rejected ones to quarantine."""
    root = scratch_path(spark, "stream_validate")
    valid, rejected = S.validated_requests(_stream(spark, tables_dir, PREDICT_REQUESTS))
    valid_paths, quarantine = _paths(root, "valid"), _paths(root, "quarantine")
    S.run_all([S.append_to_files(valid, valid_paths), S.append_to_files(rejected, quarantine)])
    return spark.read.parquet(valid_paths.sink).unionByName(spark.read.parquet(quarantine.sink))


def stream_predict_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score request bodies as they stream in with a model trained and saved beforehand."""
    root = scratch_path(spark, "stream_predict")
    M.save(M.train(read_table(spark, tables_dir, LABELED_TEXTS)), f"{root}/model")
    model = M.load(f"{root}/model")
    valid, rejected = S.validated_requests(_stream(spark, tables_dir, PREDICT_REQUESTS))
    scored, quarantine = _paths(root, "scored"), _paths(root, "rejected")
    S.run_all([S.append_to_files(S.scored_requests(model, valid), scored), S.append_to_files(rejected, quarantine)])
    return spark.read.parquet(scored.sink)


def stream_request_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per UTC hour as they stream in: how many were rejected, and the share of words that training never saw."""
    root = scratch_path(spark, "stream_monitor")
    words = FE.term_counts(read_table(spark, tables_dir, LABELED_TEXTS))
    counts = _paths(root, "hours")
    S.run_all([S.update_groups(S.hourly_requests(_stream(spark, tables_dir, PREDICT_REQUESTS), words), counts)])
    S.compact_groups(spark, counts.sink, ["hour_start"])
    hours = S.latest_groups(spark, counts.sink, ["hour_start"])
    return hours.withColumn("share_unknown", F.try_divide("n_unknown", "n_words"))


STREAM_REQUEST_MONITOR_SQL = f"""
WITH known AS (SELECT DISTINCT unnest({sql_text.tokens('clean_text')}) AS term FROM labeled_texts),
     valid AS ({training.VALID_REQUESTS_SQL}),
     words AS (SELECT request_id, unnest({sql_text.tokens(sql_text.clean('text'))}) AS term FROM valid),
     per AS (SELECT request_id, count(*) AS n, count(*) FILTER (WHERE term NOT IN (SELECT term FROM known)) AS unseen
             FROM words GROUP BY 1)
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS n_requests,
       count(*) FILTER (WHERE v.request_id IS NULL) AS n_rejected,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS n_words, CAST(coalesce(sum(unseen), 0) AS BIGINT) AS n_unknown,
       coalesce(sum(unseen), 0) / nullif(coalesce(sum(n), 0), 0) AS share_unknown
FROM predict_requests r LEFT JOIN valid v USING (request_id) LEFT JOIN per USING (request_id) GROUP BY 1
"""

STREAM_CURATE_MESSAGES_SQL = f"SELECT * FROM {sql_text.curated()}"
STREAM_KEYWORD_LABELS_SQL = labeling.LABEL_MESSAGES_KEYWORD_SQL
STREAM_DAILY_CATEGORY_COUNTS_SQL = labeling.DAILY_CATEGORY_COUNTS_SQL
STREAM_VALIDATE_REQUESTS_SQL = reports.VALIDATE_REQUESTS_SQL
STREAM_PREDICT_REQUESTS_SQL = training.PREDICT_REQUESTS_BATCH_SQL
