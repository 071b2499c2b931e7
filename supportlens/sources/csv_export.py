"""Reading and writing header CSV exports with quoted, multi-line fields.

Quotes are escaped by doubling them, so values keep commas, quotes, line
breaks and trailing backslashes. Every column is read as a string; no type
is inferred. A multi-line CSV file cannot be split, so exports should come
as many files, and jobs land them as Parquet before heavier work.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

READ_OPTIONS = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"', "inferSchema": "false"}
WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """All-string DataFrame of a header CSV export; an empty field reads as null."""
    return spark.read.options(**READ_OPTIONS).csv(path)


def write_csv_export(df: DataFrame, path: str) -> None:
    """Write `df` as header CSV: every value quoted, quotes doubled, null as an empty field."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def land_csv_export(spark: SparkSession, csv_path: str, target: str) -> tuple[DataFrame, int]:
    """Read a CSV export once, write it as Parquet, and report how many records it held.

    The count is observed while the rows are written, so the CSV is parsed once.
    """
    records = Observation("records")
    read_csv_export(spark, csv_path).observe(records, F.count(F.lit(1)).alias("n_records")).write.mode(
        "overwrite"
    ).parquet(target)
    n_records = int(records.get["n_records"])
    log.info("read %d records from %s", n_records, csv_path)
    return spark.read.parquet(target), n_records
