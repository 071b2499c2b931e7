"""Reading the Parquet tables the jobs start from."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RAW_MESSAGES = "raw_messages"
LABELED_TEXTS = "labeled_texts"
PREDICT_REQUESTS = "predict_requests"
CATEGORY_TERMS = "category_terms"
SENTIMENT_TEXTS = "sentiment_texts"


def table_path(tables_dir: str, name: str) -> str:
    """Location of table `name` inside `tables_dir` (a `<name>.parquet` file or folder)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))
