"""The corpus jobs over a folder of tables; each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlens.llm import (
    bpe,
    clusters,
    licenses,
    manifest,
    packing,
    passages,
    personal_data,
    recurrent,
    repeats,
    similar_sets,
    token_files,
    toxicity,
    vectors,
)
from supportlens.sources.tables import read_table
from supportlens.workspace import materialize, scratch_path

VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"


def tokenizer_path(vocabulary: str = VOCABULARY) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)


def fold(folds: int, held: int) -> Column:
    """True for documents held out of training: CRC-32 of the id as text, modulo `folds`, is `held`."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == held, F.lit(False))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents hold benchmark passages."""
    return passages.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of 50 words and more that occur elsewhere in the corpus too."""
    return repeats.repeated_passages(read_table(spark, tables_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of the same label with a cosine of 0.93 and more."""
    return vectors.near_vectors(read_table(spark, tables_dir, "embeddings"), 0.93)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_sets.similar_documents(read_table(spark, tables_dir, "documents"), width=3, percent=90)


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and report, from the files, where each document lies and a checksum."""
    docs = read_table(spark, tables_dir, "documents")
    shards = token_files.write_token_files(docs, tokenizer_path(), scratch_path(spark, "tokens"))
    return token_files.read_documents(shards, token_files.crc32_of_ids).withColumnRenamed("value", "ids_crc32")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity scores of all documents, from labels of two thirds of them."""
    docs = read_table(spark, tables_dir, "documents")
    held = fold(3, 1)
    labels = read_table(spark, tables_dir, "labels").where(~held)
    scored = toxicity.score(docs.select("doc_id", "text", "lang"), toxicity.train(docs, labels))
    predicted = (F.col("score") >= toxicity.CUTOFF).cast("int")
    return scored.select("doc_id", held.alias("held_out"), "score", predicted.alias("predicted"), F.col("toxic").alias("rejected"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the exact formats, and all spans."""
    found = personal_data.personal_data(read_table(spark, tables_dir, "documents"))
    counts = [F.size(F.filter("exact", _of_kind(kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    exact = F.sha2(personal_data.listed(F.col("exact")).cast("binary"), 256)
    return found.select("doc_id", *counts, exact.alias("base_sha256"), personal_data.listed(F.col("spans")).alias("spans"))


def _of_kind(kind: str):
    return lambda span: span["kind"] == kind


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in documents, with the share of each that is matched."""
    return licenses.license_spans(read_table(spark, tables_dir, "documents"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return bpe.round_trip_digests(read_table(spark, tables_dir, "documents"), tokenizer_path())


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probabilities of all documents under a model trained on six sevenths of them."""
    docs = read_table(spark, tables_dir, "documents")
    held = fold(7, 2)
    training = docs.where(~held)
    counts = materialize(recurrent.word_counts(training))
    model = recurrent.train(training, counts)
    scored = recurrent.score(docs, model, counts)
    return scored.withColumns({"held_out": held, "train_tokens": F.lit(model.tokens).cast("long")}).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings in 16 clusters, with distances and the digest of each centroid."""
    return clusters.clusters(read_table(spark, tables_dir, "embeddings"))


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A manifest of all documents, and whether each, a third of them altered, still leads to its root.

    Alteration lower-cases A-Z in the texts of documents whose id has a CRC-32 divisible by 3.
    """
    docs = read_table(spark, tables_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    altered = F.when(fold(3, 0), manifest.lower_ascii(F.col("text"))).otherwise(F.col("text"))
    leaf, now = (manifest.leaf([*fields, text]) for text in (F.col("text"), altered))
    built = manifest.build(docs.select("doc_id", "lang", leaf.alias("leaf"), now.alias("now")), "lang", "doc_id")
    folded = manifest.fold(F.col("now"), F.col("path"))
    proved = manifest.prove(built).select(
        "doc_id", "leaf", "subroot", F.lit(built.root).alias("root"),
        manifest.digest(manifest.siblings(F.col("path"))).alias("proof_sha256"), folded.alias("folded_root"),
    )
    return proved.withColumn("verified", F.col("folded_root") == F.col("root"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens: where each piece lies."""
    pieces = packing.cut_documents(read_table(spark, tables_dir, "documents"), tokenizer_path(WORD_VOCABULARY))
    return packing.place(pieces)
