"""Structured Streaming versions of curation, labeling, validation and scoring.

Every stream writes through a checkpoint, so a restart resumes after the
last committed micro-batch:

* Row-wise outputs use the Parquet file sink in append mode, which records
  committed files in its own log; readers see each row exactly once.
* Running aggregates (per-author totals, per-day counts) keep their state in
  the state store and write each micro-batch's updated groups to its own
  folder, `batch_id=N`. A replayed batch finds its folder committed and
  skips it, and a reader takes each group's row from the latest batch.

No watermark is set: late rows still count in their own group. State is
one row per author or per day and category; on large clusters a RocksDB
state store keeps it off the JVM heap.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from supportlens.functions import scores as SC
from supportlens.functions import text as T
from supportlens.functions.requests import parse_request
from supportlens.operators import curation as C
from supportlens.operators import labeling as L
from supportlens.operators import model as M
from supportlens.operators.joins import attach_by_key
from supportlens.sources.landing import COMMIT_MARKER, is_committed
from supportlens.workspace import file_system

BATCH_COLUMN = "batch_id"


@dataclass(frozen=True)
class StreamPaths:
    """Where one streaming job keeps its output and its checkpoint."""

    sink: str
    checkpoint: str


def read_stream(spark: SparkSession, path: str, schema: StructType, files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over `path` (a folder or a glob), files taken oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(path)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def append_to_files(df: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Start appending a row-wise stream to a Parquet file sink."""
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", paths.checkpoint)
    return _trigger(writer, available_now).start(paths.sink)


def _write_batch(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        target = f"{sink}/{BATCH_COLUMN}={batch_id}"
        if is_committed(batch.sparkSession, target):
            return
        batch.write.mode("overwrite").parquet(target)

    return write


def update_groups(df: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Start a running aggregate whose updated groups land in one folder per micro-batch."""
    writer = (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(_write_batch(paths.sink))
    )
    return _trigger(writer, available_now).start()


def _snapshots(sink: str) -> str:
    return f"{sink}__snapshots"


def _latest_snapshot(spark: SparkSession, sink: str) -> int | None:
    """Batch id covered by the newest committed snapshot of `sink`, if any."""
    fs, root = file_system(spark, _snapshots(sink))
    if not fs.exists(root):
        return None
    covered = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("upto=") and fs.exists(status.getPath().suffix("/" + COMMIT_MARKER)):
            covered.append(int(name.split("=", 1)[1]))
    return max(covered) if covered else None


def latest_groups(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """Current value of every group: its row from the latest micro-batch that updated it.

    Reading starts from the newest committed snapshot (see `compact_groups`)
    and adds only the batch folders after it, which partition pruning skips
    to; without a snapshot every batch folder is read.
    """
    updates = spark.read.parquet(sink)
    upto = _latest_snapshot(spark, sink)
    if upto is not None:
        snapshot = spark.read.parquet(f"{_snapshots(sink)}/upto={upto}").withColumn(BATCH_COLUMN, F.lit(upto))
        updates = updates.where(F.col(BATCH_COLUMN) > upto).unionByName(snapshot)
    values = [c for c in updates.columns if c not in keys and c != BATCH_COLUMN]
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("__latest"))
    return latest.select(*keys, *[F.col(f"__latest.{c}").alias(c) for c in values])


def compact_groups(spark: SparkSession, sink: str, keys: list[str]) -> int | None:
    """Write the current value of every group as a snapshot covering the batches so far.

    Safe to run beside the stream: the snapshot covers the newest batch folder
    that is committed when it starts, and readers use it only once its own
    commit marker exists. Returns the covered batch id (None before the first
    batch). Old batch folders stay; a retention rule may remove those covered.
    """
    fs, root = file_system(spark, sink)
    committed = [
        int(st.getPath().getName().split("=", 1)[1])
        for st in (fs.listStatus(root) if fs.exists(root) else [])
        if st.getPath().getName().startswith(f"{BATCH_COLUMN}=")
        and fs.exists(st.getPath().suffix("/" + COMMIT_MARKER))
    ]
    if not committed:
        return None
    upto = max(committed)
    if upto == _latest_snapshot(spark, sink):
        return upto
    base = _latest_snapshot(spark, sink)
    if base is None:
        pieces = spark.read.parquet(sink).where(F.col(BATCH_COLUMN) <= upto)
    else:
        snapshot = spark.read.parquet(f"{_snapshots(sink)}/upto={base}").withColumn(BATCH_COLUMN, F.lit(base))
        pieces = spark.read.parquet(sink).where((F.col(BATCH_COLUMN) > base) & (F.col(BATCH_COLUMN) <= upto))
        pieces = pieces.unionByName(snapshot)
    values = [c for c in pieces.columns if c not in keys and c != BATCH_COLUMN]
    latest = pieces.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("__latest"))
    latest.select(*keys, *[F.col(f"__latest.{c}").alias(c) for c in values]).write.mode("overwrite").parquet(
        f"{_snapshots(sink)}/upto={upto}"
    )
    return upto


# Curation ---------------------------------------------------------------------------------------


def curated_rows(raw: DataFrame) -> DataFrame:
    """Inbound rows, typed and cleaned; the brand flag is added when the result is read."""
    return C.typed_inbound(raw)


def author_totals(raw: DataFrame) -> DataFrame:
    """Running per-author totals; their state is checkpointed with the stream."""
    return C.author_totals(raw)


def curated_view(
    spark: SparkSession, rows_sink: str, authors_sink: str, threshold: int = C.BRAND_THRESHOLD
) -> DataFrame:
    """Curated rows so far, each flagged by its author's current totals.

    Flags reflect rows that arrived after the message, so an author who
    becomes a brand has all of their earlier rows flagged.
    """
    totals = latest_groups(spark, authors_sink, ["author_id"])
    brands = totals.where(
        F.col("author_id").isNotNull() & (F.col("message_count") > threshold) & (F.col("outbound_count") >= 1)
    ).select("author_id", "message_count", F.lit(True).alias("is_brand"))
    rows = spark.read.parquet(rows_sink)
    flagged = attach_by_key(rows, brands, "author_id", how="left", weight="message_count")
    return flagged.select(*rows.columns, F.coalesce(F.col("is_brand"), F.lit(False)).alias("is_brand"))


# Labeling and counting ---------------------------------------------------------------------------


def keyword_labels(raw: DataFrame, candidates: L.Candidates) -> DataFrame:
    """Inbound rows with their clean text and seed-term category."""
    rows = C.typed_inbound(raw).select("message_id", "clean_text")
    return L.classify(rows, candidates)


def daily_category_counts(raw: DataFrame, candidates: L.Candidates) -> DataFrame:
    """Running counts of inbound messages per UTC day and seed-term category."""
    labeled = L.classify(C.typed_inbound(raw).select("created_at", "clean_text"), candidates)
    return labeled.groupBy(T.utc_date("created_at").alias("utc_date"), "category").agg(
        F.count(F.lit(1)).alias("n_messages")
    )


# Requests ----------------------------------------------------------------------------------------


def validated_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected) streams, both as request_id, valid, text, reason."""
    parsed = requests.select("request_id", parse_request(F.col("payload")).alias("r")).select(
        "request_id", "r.valid", "r.text", "r.reason"
    )
    return parsed.where(F.col("valid")), parsed.where(~F.col("valid"))


def scored_requests(model: PipelineModel, valid: DataFrame) -> DataFrame:
    """Valid requests scored by a loaded bundle: request_id, label, confidence, response."""
    scored = M.predict(model, valid.select("request_id", "text"), "text")
    return scored.select(
        "request_id", "label", "confidence", SC.response_json(F.col("label"), F.col("confidence")).alias("response")
    )


def hourly_requests(requests: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Running counts per UTC hour of `received_at`: requests, rejected ones, their words and words not in `vocabulary`.

    `vocabulary` has `term` and `term_count`. Every word is one row here, and a
    request counts with its first, so one aggregate holds all counts.
    """
    parsed = requests.select(
        "request_id", T.utc_hour("received_at").alias("hour_start"), parse_request(F.col("payload")).alias("r")
    )
    words = parsed.select(
        "request_id", "hour_start", "r.valid", F.posexplode_outer(T.tokens(T.clean_text("r.text"))).alias("pos", "term")
    )
    known = vocabulary.select("term", "term_count", F.lit(True).alias("known"))
    found = attach_by_key(words, known, "term", weight="term_count", spread=F.col("request_id"))
    first = F.coalesce(F.col("pos") == 0, F.lit(True))
    return found.groupBy("hour_start").agg(
        F.count_if(first).alias("n_requests"),
        F.count_if(~F.col("valid")).alias("n_rejected"),  # a rejected request has no words, so one row
        F.count("term").alias("n_words"),
        F.count_if(F.col("term").isNotNull() & F.col("known").isNull()).alias("n_unknown"),
    )


def run_all(queries: list[StreamingQuery]) -> None:
    """Wait for every query to finish; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()

