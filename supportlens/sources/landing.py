"""Landing a raw export once as a committed Parquet table.

A landed table is committed when it holds Spark's `_SUCCESS` marker, which
the output committer writes only after every file is in place. Landing is
idempotent:

* a committed target is left alone and read back;
* a missing target is written beside its place and moved there when complete;
* an empty target is written; hidden entries only (such as the
  `_temporary` folder a write leaves when it stops before committing) count
  as empty;
* a target holding data files but no marker (a write stopped while
  committing, or a foreign one) is an error, unless the caller asks for
  `overwrite`, which replaces it.

So running twice, or rerunning after a stop at any point (with `overwrite`
if the stop left data files behind), gives exactly the rows of one clean run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from supportlens.workspace import file_system

COMMIT_MARKER = "_SUCCESS"


class UncommittedTargetError(RuntimeError):
    """The target holds files but no commit marker."""


def target_state(spark: SparkSession, path: str) -> str:
    """'missing', 'empty', 'committed' or 'uncommitted'."""
    fs, p = file_system(spark, path)
    if not fs.exists(p):
        return "missing"
    if fs.exists(p.suffix("/" + COMMIT_MARKER)):
        return "committed"
    if fs.getFileStatus(p).isFile():
        return "uncommitted"
    visible = [st for st in fs.listStatus(p) if not st.getPath().getName().startswith(("_", "."))]
    return "empty" if not visible else "uncommitted"


def is_committed(spark: SparkSession, path: str) -> bool:
    return target_state(spark, path) == "committed"


def land(df: DataFrame, target: str, overwrite: bool = False) -> DataFrame:
    """Write `df` to `target` unless a committed copy is there; return the landed rows."""
    spark = df.sparkSession
    state = target_state(spark, target)
    if state == "committed" and not overwrite:
        return spark.read.parquet(target)
    if state == "uncommitted" and not overwrite:
        raise UncommittedTargetError(
            f"{target} holds files but no {COMMIT_MARKER} marker; land with overwrite=True to replace it"
        )
    if state == "missing":
        # Files appear at the target all at once, so a stop while committing leaves nothing there.
        staging = f"{target.rstrip('/')}.landing-{uuid.uuid4().hex}"
        df.write.parquet(staging)
        fs, source = file_system(spark, staging)
        if not fs.rename(source, file_system(spark, target)[1]) and not is_committed(spark, target):
            raise UncommittedTargetError(f"{staging} could not be moved to {target}")
    else:
        df.write.mode("overwrite").parquet(target)
    if not is_committed(spark, target):
        # the session's committer writes no marker; the write finished, so add it
        fs, p = file_system(spark, target)
        fs.create(p.suffix("/" + COMMIT_MARKER), True).close()
    return spark.read.parquet(target)
