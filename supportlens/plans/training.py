"""Training and scoring jobs: features, naive Bayes and logistic models, batch predictions.

The model family behind the category classifier is multinomial naive Bayes
on word counts: one distributed aggregation fits it, and its parameters can
be recomputed exactly in SQL. Logistic regression is the regularised,
iteratively optimised alternative, standing in for fine-tuning a network.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlens.functions import scores as SC
from supportlens.functions import text as T
from supportlens.functions.requests import parse_request
from supportlens.operators import curation as C
from supportlens.operators import features as FE
from supportlens.operators import labeling as L
from supportlens.operators import model as M
from supportlens.plans import sql_text as S
from supportlens.sources.files import write_table
from supportlens.sources.tables import CATEGORY_TERMS, LABELED_TEXTS, PREDICT_REQUESTS, RAW_MESSAGES, read_table
from supportlens.workspace import scratch_path

SEQUENCE_LENGTH = 128


def _labeled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LABELED_TEXTS)


def split_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid: request_id, text; rejected: request_id, payload, reason)."""
    parsed = requests.select("request_id", "payload", parse_request(F.col("payload")).alias("r"))
    valid = parsed.where(F.col("r.valid")).select("request_id", F.col("r.text").alias("text"))
    rejected = parsed.where(~F.col("r.valid")).select("request_id", "payload", F.col("r.reason").alias("reason"))
    return valid, rejected


def label_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories of the labeled texts numbered from 0 by first appearance in message id order."""
    return FE.label_dictionary(_labeled(spark, tables_dir))


def _dictionary_sql(labeled: str = "labeled_texts") -> str:
    return f"""
SELECT category, CAST(row_number() OVER (ORDER BY first_id, category) - 1 AS INTEGER) AS label
FROM (SELECT category, min(message_id) AS first_id FROM {labeled} GROUP BY category)
"""


_DICTIONARY_SQL = _dictionary_sql()

LABEL_DICTIONARY_SQL = _DICTIONARY_SQL


def encode_category_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every labeled text with the class id of its category."""
    labeled = _labeled(spark, tables_dir)
    names = FE.label_names(labeled)
    label = FE.encode_label(F.col("category"), names).alias("label")
    return labeled.select("message_id", "clean_text", "category", label)


ENCODE_CATEGORY_LABELS_SQL = f"""
SELECT t.message_id, t.clean_text, t.category, d.label FROM labeled_texts t JOIN ({_DICTIONARY_SQL}) d USING (category)
"""


def word_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word of the training texts with its counts and an id from 3 in word order."""
    return FE.vocabulary(_labeled(spark, tables_dir))


_VOCABULARY_SQL = f"""
SELECT term, count(*) AS term_count, count(DISTINCT rid) AS doc_count,
       CAST(row_number() OVER (ORDER BY term) + 2 AS INTEGER) AS token_id
FROM (SELECT rid, unnest(toks) AS term FROM (
        SELECT row_number() OVER () AS rid, {S.tokens('clean_text')} AS toks FROM labeled_texts))
GROUP BY term
"""

WORD_VOCABULARY_SQL = _VOCABULARY_SQL


def _sequences(spark: SparkSession, tables_dir: str, length: int) -> DataFrame:
    labeled = _labeled(spark, tables_dir)
    return FE.fixed_length_sequences(labeled, FE.vocabulary(labeled), "clean_text", length)


def tokenize_fixed_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every training text as start, word ids, end and padding to 128, with its attention mask."""
    return _sequences(spark, tables_dir, SEQUENCE_LENGTH).select(
        "message_id", "n_tokens", "input_ids", "attention_mask", "token_type_ids"
    )


def _sequence_sql(length: int) -> str:
    body = (
        f"[1] || list_transform(toks[1:{length - 2}], lambda t: map_extract(v.ids, t)[1]) || [2]"
    )
    return f"""
SELECT message_id, clean_text, category, CAST(len(toks) AS INTEGER) AS n_tokens,
       {body} || list_transform(range({length} - len({body})), lambda i: 0) AS input_ids,
       list_transform(range(len({body})), lambda i: 1) || list_transform(range({length} - len({body})), lambda i: 0)
         AS attention_mask,
       list_transform(range({length}), lambda i: 0) AS token_type_ids
FROM (SELECT *, {S.tokens('clean_text')} AS toks FROM labeled_texts)
CROSS JOIN (SELECT map(list(term), list(token_id)) AS ids FROM ({_VOCABULARY_SQL})) v
"""


TOKENIZE_FIXED_LENGTH_SQL = f"""
SELECT message_id, n_tokens, CAST(input_ids AS INTEGER[]) AS input_ids,
       CAST(attention_mask AS INTEGER[]) AS attention_mask, CAST(token_type_ids AS INTEGER[]) AS token_type_ids
FROM ({_sequence_sql(SEQUENCE_LENGTH)})
"""


def prepare_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every labeled text with its class id and fixed-length token arrays."""
    labeled = _labeled(spark, tables_dir)
    names = FE.label_names(labeled)
    seqs = FE.fixed_length_sequences(labeled, FE.vocabulary(labeled), "clean_text", SEQUENCE_LENGTH)
    return seqs.select(
        "message_id",
        "clean_text",
        "category",
        FE.encode_label(F.col("category"), names).alias("label"),
        "input_ids",
        "attention_mask",
        "token_type_ids",
    )


PREPARE_TRAINING_SET_SQL = f"""
SELECT s.message_id, s.clean_text, s.category, d.label, CAST(input_ids AS INTEGER[]) AS input_ids,
       CAST(attention_mask AS INTEGER[]) AS attention_mask, CAST(token_type_ids AS INTEGER[]) AS token_type_ids
FROM ({_sequence_sql(SEQUENCE_LENGTH)}) s JOIN ({_DICTIONARY_SQL}) d USING (category)
"""


def naive_bayes_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every class's log prior and every (class, word) log likelihood of the naive Bayes model."""
    return M.naive_bayes_table(_labeled(spark, tables_dir))


def _nb_table_sql(labeled: str = "labeled_texts") -> str:
    return f"""
WITH w AS (SELECT category, unnest({S.tokens('clean_text')}) AS term FROM {labeled}),
     pc AS (SELECT category, term, count(*) AS count_cw FROM w GROUP BY ALL),
     cs AS (SELECT category, count(*) AS docs_c FROM {labeled} GROUP BY ALL),
     tc AS (SELECT category, sum(count_cw) AS tokens_c FROM pc GROUP BY ALL),
     v AS (SELECT DISTINCT term FROM pc),
     k AS (SELECT count(*) AS k FROM cs),
     n AS (SELECT count(*) AS docs FROM {labeled}),
     nv AS (SELECT count(*) AS nv FROM v)
SELECT cs.category, v.term, ln((docs_c + 1.0) / (docs + k)) AS log_prior,
       ln((coalesce(count_cw, 0) + 1.0) / (coalesce(tokens_c, 0) + nv)) AS log_likelihood
FROM v CROSS JOIN cs CROSS JOIN k CROSS JOIN n CROSS JOIN nv
LEFT JOIN pc ON pc.category = cs.category AND pc.term = v.term
LEFT JOIN tc ON tc.category = cs.category
"""


_NB_TABLE_SQL = _nb_table_sql()

NAIVE_BAYES_PARAMETERS_SQL = _NB_TABLE_SQL


def _model(spark: SparkSession, tables_dir: str) -> M.WordModel:
    return M.train_words(_labeled(spark, tables_dir))


def _valid_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid, _ = split_requests(read_table(spark, tables_dir, PREDICT_REQUESTS))
    return valid


def naive_bayes_predict_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best naive Bayes category and its posterior probability for every valid request."""
    model = _model(spark, tables_dir)
    scored = M.predict(model, _valid_requests(spark, tables_dir), "text")
    return scored.select("request_id", "label", "confidence")


VALID_REQUESTS_SQL = """
SELECT request_id, json_extract_string(payload, '$.text') AS text FROM predict_requests
WHERE CASE WHEN coalesce(json_valid(payload), false)
           THEN json_type(payload) = 'OBJECT' AND coalesce(json_type(payload, '$.text') = 'VARCHAR', false)
           ELSE false END
"""


def naive_bayes_scores_sql(source: str, id_col: str, text_expr: str, labeled: str = "labeled_texts") -> str:
    """(id, label, confidence) of naive Bayes trained on `labeled`, scoring `text_expr` of `source`."""
    return f"""
WITH nb AS ({_nb_table_sql(labeled)}),
     d AS ({_dictionary_sql(labeled)}),
     r AS (SELECT {id_col} AS rid, {text_expr} AS t FROM {source}),
     rt AS (SELECT rid, unnest({S.tokens('t')}) AS term FROM r),
     priors AS (SELECT DISTINCT category, log_prior FROM nb),
     ll AS (SELECT rt.rid, nb.category, sum(nb.log_likelihood) AS s
            FROM rt JOIN nb ON rt.term = nb.term GROUP BY ALL),
     sc AS (SELECT r.rid, p.category, d.label, p.log_prior + coalesce(ll.s, 0) AS score
            FROM r CROSS JOIN priors p JOIN d ON d.category = p.category
            LEFT JOIN ll ON ll.rid = r.rid AND ll.category = p.category),
     pr AS (SELECT *, exp(score - max(score) OVER (PARTITION BY rid)) AS e FROM sc)
SELECT rid AS {id_col}, arg_min(category, label) FILTER (WHERE e = 1.0) AS label,
       round_even(1.0 / sum(e), 3) AS confidence
FROM pr GROUP BY rid
"""


_REQUEST_SCORES_SQL = naive_bayes_scores_sql(f"({VALID_REQUESTS_SQL})", "request_id", S.clean("text"))

NAIVE_BAYES_PREDICT_REQUESTS_SQL = _REQUEST_SCORES_SQL


def train_category_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save the category model; one row per class with its id and training rows."""
    labeled = _labeled(spark, tables_dir)
    model = M.train_words(labeled)
    M.save(model, scratch_path(spark, "category_model"))
    names = M.labels_of(model)
    counts = labeled.groupBy("category").agg(F.count(F.lit(1)).alias("n_examples"))
    return counts.select(FE.encode_label(F.col("category"), names).alias("label"), "category", "n_examples")


TRAIN_CATEGORY_MODEL_SQL = f"""
SELECT d.label, d.category, count(*) AS n_examples
FROM labeled_texts t JOIN ({_DICTIONARY_SQL}) d USING (category) GROUP BY ALL
"""


def train_logistic_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit L2-regularised multinomial logistic regression on word counts, save it, and
    give each distinct message its most probable label and that probability."""
    labeled = _labeled(spark, tables_dir)
    model = M.train_words(labeled, family="logistic")
    M.save(model, scratch_path(spark, "logistic_model"))
    distinct = labeled.dropDuplicates(["message_id"])
    scored = M.predict(model, distinct, "clean_text", already_clean=True)
    return scored.select(
        "message_id", "category", "label", F.array_max("probabilities").alias("probability")
    )


def holdout_split(labeled: DataFrame, test_percent: int = 20, key: str = "message_id") -> tuple[DataFrame, DataFrame]:
    """(train, test) by a hash of the message id: repeats of a message stay on one side,
    and the same ids always give the same split."""
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(100))
    return labeled.where(bucket >= test_percent), labeled.where(bucket < test_percent)


def holdout_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy on held-out messages against always guessing the training part's top category."""
    train_part, test_part = holdout_split(_labeled(spark, tables_dir))
    model = M.train_words(train_part)
    scored = M.predict(model, test_part, "clean_text", already_clean=True)
    majority = (
        train_part.groupBy("category").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "category").limit(1)
    )
    top = majority.select("category").scalar()
    n_train = train_part.agg(F.count(F.lit(1))).scalar()
    return scored.agg(
        n_train.alias("n_train"),
        F.count(F.lit(1)).alias("n_test"),
        F.avg((F.col("label") == F.col("category")).cast("double")).alias("accuracy"),
        F.avg((F.col("category") == top).cast("double")).alias("majority_accuracy"),
    )


def model_save_load_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of the model before saving beside those of the same model loaded back."""
    model = _model(spark, tables_dir)
    requests = _valid_requests(spark, tables_dir)
    before = M.predict(model, requests, "text").select(
        "request_id", F.col("label").alias("label_before"), F.col("confidence").alias("confidence_before")
    )
    before = write_table(before, scratch_path(spark, "scores_before_save"))
    path = scratch_path(spark, "category_model")
    M.save(model, path)
    loaded = M.load(path)
    after = M.predict(loaded, requests, "text").select(
        "request_id", F.col("label").alias("label_after"), F.col("confidence").alias("confidence_after")
    )
    return before.join(after, "request_id", "full_outer").select(
        "request_id", "label_before", "confidence_before", "label_after", "confidence_after"
    )


def predict_curated_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every curated customer message with the category model and write the scores."""
    model_path = scratch_path(spark, "category_model")
    M.save(_model(spark, tables_dir), model_path)
    curated = C.typed_inbound(read_table(spark, tables_dir, RAW_MESSAGES)).select("message_id", "clean_text")
    scored = M.predict(M.load(model_path), curated, "clean_text", already_clean=True)
    return write_table(scored.select("message_id", "label", "confidence"), scratch_path(spark, "scored_messages"))


MODEL_SAVE_LOAD_ROUNDTRIP_SQL = f"""
SELECT request_id, label AS label_before, confidence AS confidence_before, label AS label_after,
       confidence AS confidence_after
FROM ({_REQUEST_SCORES_SQL})
"""

PREDICT_CURATED_MESSAGES_SQL = f"""
SELECT c.message_id, p.label, p.confidence
FROM {S.curated()} c
JOIN ({naive_bayes_scores_sql(f"(SELECT DISTINCT coalesce(clean_text, '') AS t FROM {S.curated()})", "t", "t")}) p
  ON p.t = coalesce(c.clean_text, '')
"""


def score_requests(model: PipelineModel | M.WordModel, requests: DataFrame, rejected_path: str | None = None) -> DataFrame:
    """Valid requests scored as (request_id, label, confidence, response); rejected ones,
    with their reason, are written to `rejected_path` when given."""
    valid, rejected = split_requests(requests)
    if rejected_path is not None:
        rejected.write.mode("overwrite").parquet(rejected_path)
    scored = M.predict(model, valid, "text")
    return scored.select(
        "request_id", "label", "confidence", SC.response_json(F.col("label"), F.col("confidence")).alias("response")
    )


def predict_requests_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every valid request body with the saved model, as the endpoint's JSON response."""
    model_path = scratch_path(spark, "category_model")
    M.save(_model(spark, tables_dir), model_path)
    model = M.load(model_path)
    requests = read_table(spark, tables_dir, PREDICT_REQUESTS)
    return score_requests(model, requests, scratch_path(spark, "rejected_requests"))


PREDICT_REQUESTS_BATCH_SQL = f"""
SELECT request_id, label, confidence, json_object('label', label, 'confidence', confidence)::VARCHAR AS response
FROM ({_REQUEST_SCORES_SQL})
"""


def prediction_label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per predicted label and their mean rounded confidence."""
    scored = M.predict(_model(spark, tables_dir), _valid_requests(spark, tables_dir), "text")
    return scored.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_requests"), F.avg("confidence").alias("mean_confidence")
    )


PREDICTION_LABEL_DISTRIBUTION_SQL = f"""
SELECT label, count(*) AS n_requests, avg(confidence) AS mean_confidence FROM ({_REQUEST_SCORES_SQL}) GROUP BY label
"""


def keyword_model_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests by seed-term category of their cleaned text against the model's label."""
    candidates = L.load_candidates(read_table(spark, tables_dir, CATEGORY_TERMS))
    scored = M.predict(_model(spark, tables_dir), _valid_requests(spark, tables_dir), "text")
    keyword = L.guarded_category(T.clean_text("text"), candidates)
    return scored.groupBy(keyword.alias("keyword_category"), F.col("label").alias("model_label")).agg(
        F.count(F.lit(1)).alias("n_requests")
    )


KEYWORD_MODEL_AGREEMENT_SQL = f"""
SELECT {S.keyword_category(S.clean('r.text'))} AS keyword_category, p.label AS model_label, count(*) AS n_requests
FROM ({VALID_REQUESTS_SQL}) r JOIN ({_REQUEST_SCORES_SQL}) p USING (request_id)
GROUP BY ALL
"""
