"""The pipeline's stages as jobs that hand over through written tables, and the chain of all.

land -> curate -> label -> train -> score. Each stage reads the table the
previous stage committed, so a failed stage reruns alone and no stage keeps
another's lineage alive.
"""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlens.operators import curation as C
from supportlens.operators import labeling as L
from supportlens.operators import model as M
from supportlens.plans import sql_text as S
from supportlens.plans.training import VALID_REQUESTS_SQL, naive_bayes_scores_sql, score_requests
from supportlens.sources.csv_export import land_csv_export
from supportlens.sources.files import write_table
from supportlens.sources.landing import land
from supportlens.sources.tables import CATEGORY_TERMS, PREDICT_REQUESTS, RAW_MESSAGES, read_table
from supportlens.workspace import scratch_path, stable_path

log = logging.getLogger(__name__)


def curate_job(spark: SparkSession, csv_path: str, curated_path: str, staging_path: str) -> tuple[DataFrame, int]:
    """CSV export to curated Parquet: land the CSV, report its record count, curate, overwrite.

    Returns the curated table read back and the number of records read.
    """
    raw, n_records = land_csv_export(spark, csv_path, staging_path)
    curated = write_table(C.curate(raw), curated_path, mode="overwrite")
    return curated, n_records


def label_job(
    spark: SparkSession,
    curated: DataFrame,
    candidates: L.Candidates,
    labeled_path: str,
    limit: int | None = None,
) -> DataFrame:
    """Curated messages to a labeled table (message_id as a number, clean_text, category).

    With `limit`, only the earliest `limit` messages in time order are labeled.
    """
    rows = curated
    if limit is not None:
        rows = C.earliest(curated, limit, C.time_order(), "rank_no")
    labeled = L.classify(rows, candidates).select(
        F.col("message_id").try_cast("bigint").alias("message_id"), "clean_text", "category"
    )
    return write_table(labeled, labeled_path)


def train_job(labeled: DataFrame, model_path: str, family: str = "naive_bayes") -> PipelineModel | M.WordModel:
    """Fit the category model on a labeled table and save the bundle."""
    model = M.train_words(labeled, family=family)
    M.save(model, model_path)
    return model


def predict_job(model_path: str, requests: DataFrame, scored_path: str, rejected_path: str) -> DataFrame:
    """Load the bundle once and score request bodies; rejected bodies go to their own table."""
    model = M.load(model_path)
    return write_table(score_requests(model, requests, rejected_path), scored_path)


def land_raw_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the raw export once as a committed table and return its rows.

    The landing place is derived from the source's files, so a rerun finds the
    committed copy and skips the write, and a changed source is landed anew.
    """
    raw = read_table(spark, tables_dir, RAW_MESSAGES)
    return land(raw, stable_path(spark, "landed_raw_messages", raw))


LAND_RAW_EXPORT_SQL = "SELECT * FROM raw_messages"


def raw_to_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stage in one application: land, curate, label, train, save, reload, score.

    Landing is idempotent across runs (a rerun reuses the committed landing);
    the later stages overwrite their own tables on every run.
    """
    root = scratch_path(spark, "pipeline")
    landed = land_raw_export(spark, tables_dir)
    curated = write_table(C.curate(landed), f"{root}/curated")
    candidates = L.load_candidates(read_table(spark, tables_dir, CATEGORY_TERMS))
    labeled = label_job(spark, curated, candidates, f"{root}/labeled")
    train_job(labeled, f"{root}/model")
    scored = predict_job(
        f"{root}/model", read_table(spark, tables_dir, PREDICT_REQUESTS), f"{root}/scored", f"{root}/rejected"
    )
    return scored.select("request_id", "label", "confidence")


_KEYWORD_LABELED_SQL = f"""
(SELECT TRY_CAST(message_id AS BIGINT) AS message_id, clean_text, {S.keyword_category('clean_text')} AS category
 FROM {S.curated()})
"""

RAW_TO_PREDICTIONS_SQL = naive_bayes_scores_sql(
    f"({VALID_REQUESTS_SQL})", "request_id", S.clean("text"), labeled=_KEYWORD_LABELED_SQL
)
