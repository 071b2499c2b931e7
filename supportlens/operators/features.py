"""Training features: label dictionary, word vocabulary and fixed-length id sequences.

Class ids follow first appearance in ascending message id order, so they do
not depend on file order or partitioning. The word vocabulary is data-sized;
it stays a DataFrame and is joined, never collected. Only the label names,
a handful of strings, reach the driver.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supportlens.functions import text as T
from supportlens.operators.curation import number_rows
from supportlens.operators.joins import attach_by_key
from supportlens.sources.files import write_table

PAD_ID, START_ID, END_ID = 0, 1, 2
FIRST_WORD_ID = 3
# Most classes a label dictionary may hold; labels are names, not data.
MAX_CLASSES = 10_000


def label_dictionary(labeled: DataFrame, label_col: str = "category", order_col: str = "message_id") -> DataFrame:
    """(category, label): categories numbered from 0 by first appearance in `order_col` order.

    One aggregate row per category is ranked, so the ranking window sees only
    as many rows as there are categories.
    """
    first_seen = labeled.groupBy(label_col).agg(F.min(order_col).alias("__first"))
    rank = F.row_number().over(Window.orderBy("__first", label_col)) - 1
    return first_seen.select(label_col, rank.cast("int").alias("label"))


def label_names(labeled: DataFrame, label_col: str = "category", order_col: str = "message_id") -> list[str]:
    """Category names in class-id order; fails with fewer than two classes."""
    rows = label_dictionary(labeled, label_col, order_col).orderBy("label").limit(MAX_CLASSES + 1).collect()
    if len(rows) > MAX_CLASSES:
        raise ValueError(f"more than {MAX_CLASSES} classes")
    names = [r[label_col] for r in rows]
    if len(names) < 2:
        raise ValueError(f"training needs at least two classes, found {len(names)}")
    return names


def encode_label(category: Column, names: list[str]) -> Column:
    """Class id of a category name (null for names outside the dictionary)."""
    lookup = F.create_map(*[x for i, n in enumerate(names) for x in (F.lit(n), F.lit(i))])
    return lookup[category].cast("int")


def term_counts(texts: DataFrame, text_col: str = "clean_text") -> DataFrame:
    """(term, term_count, doc_count) over all rows; null text has no terms."""
    words = T.tokens(text_col)
    each = F.transform(words, lambda w: F.struct(w.alias("term"), F.lit(1).alias("uses"), F.lit(0).alias("rows")))
    once = F.transform(F.array_distinct(words), lambda w: F.struct(w.alias("term"), F.lit(0).alias("uses"), F.lit(1).alias("rows")))
    return (
        texts.select(F.inline(F.concat(each, once)))
        .groupBy("term")
        .agg(F.sum("uses").alias("term_count"), F.sum("rows").alias("doc_count"))
    )


def vocabulary(texts: DataFrame, text_col: str = "clean_text") -> DataFrame:
    """(term, term_count, doc_count, token_id): ids from 3 in ascending term order."""
    counts = term_counts(texts, text_col)
    numbered = number_rows(counts, [F.col("term").asc()], "__seq")
    return numbered.select(
        "term", "term_count", "doc_count", (F.col("__seq") + FIRST_WORD_ID - 1).cast("int").alias("token_id")
    )


@dataclass(frozen=True)
class Markers:
    """Ids that stand for no word. Without an `unknown` id, words outside the vocabulary are left out."""

    padding: int = PAD_ID
    start: int = START_ID
    end: int = END_ID
    unknown: int | None = None


def pad_sequence(ids: Column, length: int, markers: Markers = Markers()) -> tuple[Column, Column, Column]:
    """(input_ids, attention_mask, token_type_ids) of `length` from content ids.

    Start marker, at most length - 2 content ids, end marker, then padding.
    """
    kept = F.slice(ids, 1, length - 2)
    body = F.concat(F.array(F.lit(markers.start)), kept, F.array(F.lit(markers.end)))
    pad = F.array_repeat(F.lit(markers.padding), F.lit(length) - F.size(body))
    input_ids = F.concat(body, pad)
    mask = F.concat(F.array_repeat(F.lit(1), F.size(body)), F.array_repeat(F.lit(0), F.lit(length) - F.size(body)))
    types = F.array_repeat(F.lit(0), length)
    return input_ids, mask, types


def token_ids(rows: DataFrame, vocab: DataFrame, text_col: str, length: int, unknown: int | None = None) -> DataFrame:
    """`rows` plus `__ids` (ids of the first length - 2 tokens), `n_tokens` and `n_unknown`.

    One pass: every token is looked up (hot words are salted when the vocabulary
    is too big to broadcast), then tokens are grouped by their row again. The
    row itself travels once, beside its tokens.
    """
    token = lambda pos, term, row: F.struct(pos.alias("__pos"), term.alias("term"), row.alias("__row"))
    whole, no_row = F.struct(*[F.col(c) for c in rows.columns]), F.lit(None).cast(rows.schema)
    itself = F.array(token(F.lit(None).cast("int"), F.lit(None).cast("string"), whole))
    tokens = F.transform(T.tokens(text_col), lambda term, pos: token(pos, term, no_row))
    numbered = rows.withColumn("__rid", F.monotonically_increasing_id())  # before the tokens, which share it
    positions = numbered.select("__rid", F.inline(F.concat(itself, tokens)))
    looked_up = attach_by_key(positions, vocab.select("term", "term_count", "token_id"), "term", weight="term_count")
    token_id = F.coalesce("token_id", F.lit(unknown))
    fits = (F.col("__pos") < length - 2) & token_id.isNotNull()
    pairs = F.collect_list(F.when(fits, F.struct("__pos", token_id.alias("id"))))
    grouped = looked_up.groupBy("__rid").agg(
        F.first("__row", ignorenulls=True).alias("__row"),
        F.sort_array(pairs)["id"].alias("__ids"),
        F.count("term").cast("int").alias("n_tokens"),
        F.count_if(F.col("term").isNotNull() & F.col("token_id").isNull()).cast("int").alias("n_unknown"),
    )
    return grouped.select("__row.*", "__ids", "n_tokens", "n_unknown")


def fixed_length_sequences(
    rows: DataFrame, vocab: DataFrame, text_col: str = "clean_text", length: int = 128
) -> DataFrame:
    """`rows` plus n_tokens, input_ids, attention_mask and token_type_ids of `length`."""
    with_ids = token_ids(rows, vocab, text_col, length)
    input_ids, mask, types = pad_sequence(F.col("__ids"), length)
    return with_ids.select(
        *rows.columns,
        "n_tokens",
        input_ids.alias("input_ids"),
        mask.alias("attention_mask"),
        types.alias("token_type_ids"),
    )


@dataclass(frozen=True)
class Vocabulary:
    """Word ids that belong to a model: the words (`term`, `term_count`, `token_id`) and the other ids."""

    words: DataFrame
    markers: Markers

    def save(self, path: str) -> None:
        """Store the vocabulary under `path`, replacing one saved there before."""
        spark = self.words.sparkSession
        write_table(self.words.select("term", "term_count", "token_id"), f"{path}/words")
        schema = ", ".join(f"{f.name} int" for f in fields(Markers))
        write_table(spark.createDataFrame([astuple(self.markers)], schema), f"{path}/markers", single_file=True)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Vocabulary:
        markers = Markers(**spark.read.parquet(f"{path}/markers").first().asDict())
        return cls(spark.read.parquet(f"{path}/words"), markers)

    def encode(self, rows: DataFrame, text_col: str, length: int) -> DataFrame:
        """`rows` plus `n_tokens`, `n_unknown` and the padded sequence of `length` with its mask and types.

        Words outside the vocabulary take the unknown-word id; a null text is empty.
        """
        with_ids = token_ids(rows, self.words, text_col, length, self.markers.unknown)
        names = ("input_ids", "attention_mask", "token_type_ids")
        columns = zip(pad_sequence(F.col("__ids"), length, self.markers), names, strict=True)
        return with_ids.select(*rows.columns, "n_tokens", "n_unknown", *[c.alias(n) for c, n in columns])


def word_ids(texts: DataFrame, text_col: str = "clean_text", unknown: int = 3) -> Vocabulary:
    """A vocabulary of all words of `texts`, with ids after the one for unknown words."""
    words = vocabulary(texts, text_col).withColumn("token_id", F.col("token_id") + unknown + 1 - FIRST_WORD_ID)
    return Vocabulary(words, Markers(unknown=unknown))
