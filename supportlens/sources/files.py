"""Writing tables and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, mode: str = "overwrite", single_file: bool = False) -> DataFrame:
    """Write `df` as Parquet at `path` and return the table read back from storage.

    Reading back cuts the lineage: later stages start from the committed files,
    so a lost executor never forces the stages before the write to rerun.
    `single_file` writes one file through one task; ask for it only for small
    tables that another tool must read as one file.
    """
    (df.coalesce(1) if single_file else df).write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)
