"""Where jobs put the tables they write and the lineage they cut.

Written tables and checkpoints live in the shared folder the cluster names in
`spark.checkpoint.dir`, so every executor can read them and a lost executor
loses nothing. The library never invents a machine-local folder on a cluster:
only a local-mode session without that setting gets a fresh temporary one.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from `spark.checkpoint.dir` when needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="supportlens-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the checkpoint folder for one job's output."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stable_path(spark: SparkSession, name: str, source: DataFrame) -> str:
    """A location that is the same on every run for the same files of `source`.

    Used for idempotent landings: a rerun finds the committed copy and skips
    it, while a source whose files changed (name, size or time) gets a new
    place. It sits under the configured `spark.checkpoint.dir` itself (not the
    per-application folder beneath it), so it outlives one application.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    digest = hashlib.sha256()
    for file in sorted(source.inputFiles()):
        fs, path = file_system(spark, file)
        status = fs.getFileStatus(path)
        digest.update(f"{file}\0{status.getLen()}\0{status.getModificationTime()}\n".encode())
    return f"{root.rstrip('/')}/{name}-{digest.hexdigest()[:20]}"


def materialize(df: DataFrame, name: str = "intermediate") -> DataFrame:
    """Compute `df` once into a Parquet table under the checkpoint folder and read it back.

    The read-back table has no lineage before the write, so a lost executor
    never reruns the stages that produced it, and its size is known to the
    planner. Unlike an eager RDD checkpoint, which computes an uncached input
    twice (once to count, once to save), the write computes it once.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def file_system(spark: SparkSession, path: str):
    """(Hadoop FileSystem, Path) for `path`, whatever its scheme (local, HDFS, object store)."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def stored_bytes(df: DataFrame) -> int:
    """Bytes on storage of the files a file-based DataFrame reads (as from `materialize`)."""
    total = 0
    for name in df.inputFiles():
        fs, path = file_system(df.sparkSession, name)
        total += fs.getFileStatus(path).getLen()
    return total
