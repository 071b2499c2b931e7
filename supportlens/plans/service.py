"""Jobs beside the prediction service: encoded requests, drafted replies and model versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlens.functions import text as T
from supportlens.operators import features as FE
from supportlens.operators import matching
from supportlens.operators import model as M
from supportlens.operators.curation import number_rows
from supportlens.operators.versions import ModelVersions
from supportlens.plans import sql_text as S
from supportlens.plans.training import SEQUENCE_LENGTH, VALID_REQUESTS_SQL, split_requests
from supportlens.sources.tables import LABELED_TEXTS, PREDICT_REQUESTS, RAW_MESSAGES, read_table
from supportlens.workspace import materialize, scratch_path


def encode_request_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid request text as 128 ids of the vocabulary saved from the training texts.

    Words the training texts lack take the unknown-word id, so a model sees how
    much of a request is new to it.
    """
    path = scratch_path(spark, "vocabulary")
    FE.word_ids(read_table(spark, tables_dir, LABELED_TEXTS)).save(path)
    valid, _ = split_requests(read_table(spark, tables_dir, PREDICT_REQUESTS))
    cleaned = valid.select("request_id", T.clean_text("text").alias("clean_text"))
    encoded = FE.Vocabulary.load(spark, path).encode(cleaned, "clean_text", SEQUENCE_LENGTH)
    return encoded.select(
        "request_id", F.col("n_tokens").alias("n_words"), "n_unknown", "input_ids", "attention_mask", "token_type_ids"
    )


_KNOWN_WORDS_SQL = f"SELECT DISTINCT unnest({S.tokens('clean_text')}) AS term FROM labeled_texts"

ENCODE_REQUEST_TEXTS_SQL = f"""
WITH v AS (SELECT map(list(term), list(id)) AS ids FROM (
             SELECT term, CAST(row_number() OVER (ORDER BY term) + 3 AS INTEGER) AS id FROM ({_KNOWN_WORDS_SQL}))),
     r AS (SELECT request_id, list_transform({S.tokens(S.clean('text'))},
                                             lambda t: coalesce(map_extract(v.ids, t)[1], 3)) AS found
           FROM ({VALID_REQUESTS_SQL}) CROSS JOIN v),
     b AS (SELECT *, [1] || found[1:{SEQUENCE_LENGTH - 2}] || [2] AS body FROM r)
SELECT request_id, CAST(len(found) AS INTEGER) AS n_words,
       CAST(len(list_filter(found, lambda i: i = 3)) AS INTEGER) AS n_unknown,
       CAST(body || list_transform(range({SEQUENCE_LENGTH} - len(body)), lambda i: 0) AS INTEGER[]) AS input_ids,
       CAST(list_transform(range({SEQUENCE_LENGTH}), lambda i: CASE WHEN i < len(body) THEN 1 ELSE 0 END) AS INTEGER[])
         AS attention_mask,
       CAST(list_transform(range({SEQUENCE_LENGTH}), lambda i: 0) AS INTEGER[]) AS token_type_ids
FROM b
"""


def suggest_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A draft answer to every valid request: the reply that the most similar answered message got."""
    valid, _ = split_requests(read_table(spark, tables_dir, PREDICT_REQUESTS))
    return matching.suggest_replies(valid, read_table(spark, tables_dir, RAW_MESSAGES))


def _accuracy(model, rows: DataFrame) -> float:
    """Share of rows whose predicted label is their category."""
    scored = M.predict(model, rows, "clean_text", already_clean=True)
    return scored.agg(F.avg((F.col("label") == F.col("category")).cast("double"))).first()[0] or 0.0


def retrain_and_promote(versions: ModelVersions, labeled: DataFrame, old: int = 60, new: int = 80) -> DataFrame:
    """Train a serving model and a challenger on newer texts; the better one on the newest texts goes into service.

    Message ids in ascending order stand for age. The serving model learns from
    the oldest `old` per cent of them, the challenger from the oldest `new` per
    cent, and both are tested on the rest. Saves both as versions. The challenger
    is put into service only if it is right more often. Returns one row for each
    model. Tables too small to train and test on are an error.
    """
    spark = labeled.sparkSession
    ids = materialize(number_rows(labeled.select("message_id").distinct(), [F.col("message_id")], "nth"))
    ends = [ids.count() * percent // 100 for percent in (old, new)]
    cuts = {r.nth: r.message_id for r in ids.where(F.col("nth").isin(ends)).collect()}
    if not {*ends} <= {*cuts}:
        raise ValueError("too few labeled messages to train and test a model")
    parts = {name: labeled.where(F.col("message_id") <= cuts[end]) for name, end in zip(("serving", "challenger"), ends, strict=True)}
    test = labeled.where(F.col("message_id") > cuts[ends[1]])
    n_test, found = test.count(), {}
    for name, rows in parts.items():
        model = M.train(rows, width=M.HASHED_WIDTH)
        sizes = rows.groupBy("category").count().orderBy(F.desc("count"), "category").first()
        majority = test.agg(F.avg((F.col("category") == sizes[0]).cast("double"))).first()[0]
        version = versions.save(model)
        if name == "serving":
            versions.promote(version)
        found[name] = version, rows.count(), _accuracy(model, test), majority
    if found["challenger"][2] > found["serving"][2]:
        versions.promote(found["challenger"][0])
    in_service = versions.in_service()
    out = [(name, n_train, n_test, right, majority, version == in_service) for name, (version, n_train, right, majority) in found.items()]
    schema = "model string, n_train bigint, n_test bigint, accuracy double, majority_accuracy double, in_service boolean"
    return spark.createDataFrame(out, schema)


def retrain_and_promote_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retrain the category model on newer labeled texts and serve it only if it is better on the newest."""
    versions = ModelVersions(spark, scratch_path(spark, "category_models"))
    return retrain_and_promote(versions, read_table(spark, tables_dir, LABELED_TEXTS))
