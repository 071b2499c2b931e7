"""Labeling messages with candidate categories.

A scorer maps a text column to one score per candidate, in candidate order.
The built-in scorer counts seed-term matches: it is an offline stand-in for
an entailment model, not entailment. The candidate with the highest score
wins, ties going to the earlier candidate. Text that is null or empty is
'unknown' and never reaches a scorer; white space alone is scored.

Candidates are a handful of configuration rows, read once on the driver and
turned into literal expressions, so labeling is a projection: no join, no
shuffle, and every executor scores its own rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supportlens.functions import scores as SC
from supportlens.functions import text as T

UNKNOWN = "unknown"
FALLBACK_SCORE = 0.5
# Most candidate rows accepted; candidates are configuration, not data.
MAX_CANDIDATES = 1000


@dataclass(frozen=True)
class Candidates:
    """Candidate categories in label order, each with its seed terms."""

    names: tuple[str, ...]
    seed_terms: tuple[tuple[str, ...], ...]
    orders: tuple[int, ...] = ()

    def __post_init__(self):
        if not self.names:
            raise ValueError("at least one candidate category is needed")
        if len(self.names) != len(set(self.names)):
            raise ValueError("candidate categories must be distinct")


def load_candidates(category_terms: DataFrame) -> Candidates:
    """Read candidates from a (category, label_order, seed_terms) table, ordered by label_order."""
    rows = (
        category_terms.select("category", "label_order", "seed_terms")
        .orderBy("label_order", "category")
        .limit(MAX_CANDIDATES + 1)
        .collect()
    )
    if len(rows) > MAX_CANDIDATES:
        raise ValueError(f"more than {MAX_CANDIDATES} candidate categories")
    return Candidates(
        names=tuple(r["category"] for r in rows),
        seed_terms=tuple(tuple(r["seed_terms"] or ()) for r in rows),
        orders=tuple(int(r["label_order"]) for r in rows),
    )


# Categories of a support desk, used when a caller names none; the last takes what fits no other.
DEFAULT_NAMES = ("billing issue", "shipping problem", "product defect", "customer service", "other")


def named_candidates(names: Sequence[str] | None = None, fallback: str = "other") -> Candidates:
    """Candidates known by name only: the words of a name are its seed terms, and `fallback` has none.

    Without names (null or an empty list) these are `DEFAULT_NAMES`.
    """
    names = tuple(names or DEFAULT_NAMES)
    return Candidates(names, tuple(() if n == fallback else tuple(n.split()) for n in names))


Scorer = Callable[[Column, Candidates], Column]


def _is_one_of(terms: tuple[str, ...]):
    return lambda t: t.isin(*terms)


def _seed_term_pattern(terms: tuple[str, ...]) -> str | None:
    """A regex matching any of `terms` as a whole token (white space or text edge on both sides).

    None when a term cannot be quoted safely; such candidates are counted token by token.
    """
    if any("\\E" in t for t in terms):
        return None
    words = [t for t in terms if t and not any(c in t for c in " \t\n\x0b\f\r")]
    if not words:
        return r"(?!)"
    alternatives = "|".join(r"\Q" + w + r"\E" for w in sorted(words, key=len, reverse=True))
    return rf"(?<![^ \t\n\x0B\f\r])(?:{alternatives})(?![^ \t\n\x0B\f\r])"


def keyword_scores(text: Column, candidates: Candidates) -> Column:
    """array<double>: per candidate, the number of tokens equal to one of its seed terms.

    Repeated tokens count each time; a candidate without seed terms scores 0.5,
    so it wins only when nothing else matches. Each candidate's count is one
    regular-expression scan of the text for whole-token matches, which stays
    in generated code; null text counts nothing.
    """
    per_candidate = []
    for terms in candidates.seed_terms:
        if not terms:
            per_candidate.append(F.lit(FALLBACK_SCORE))
            continue
        pattern = _seed_term_pattern(terms)
        if pattern is None:
            hits = F.size(F.filter(T.tokens(text), _is_one_of(terms)))
        else:
            hits = F.when(text.isNull(), F.lit(0)).otherwise(F.size(F.regexp_extract_all(text, F.lit(pattern), 0)))
        per_candidate.append(hits.cast("double"))
    return F.array(*per_candidate)


def guarded_category(text: Column, candidates: Candidates, scorer: Scorer = keyword_scores) -> Column:
    """'unknown' for null or empty text, else the best-scoring candidate."""
    best = SC.pick(candidates.names, SC.argmax(scorer(text, candidates)))
    return F.when(T.has_text(text), best).otherwise(F.lit(UNKNOWN))


def classify(
    df: DataFrame,
    candidates: Candidates,
    text_col: str = "clean_text",
    scorer: Scorer = keyword_scores,
    out_col: str = "category",
) -> DataFrame:
    """Add the category column; all other columns pass through.

    Scores are computed in their own projection, so picking the winner reads
    them once instead of scoring the text again.
    """
    scored = df.withColumn("__scores", scorer(F.col(text_col), candidates))
    best = SC.pick(candidates.names, SC.argmax(F.col("__scores")))
    category = F.when(T.has_text(text_col), best).otherwise(F.lit(UNKNOWN))
    return scored.withColumn(out_col, category).drop("__scores")


def scores_long(
    df: DataFrame,
    candidates: Candidates,
    text_col: str = "clean_text",
    keep: tuple[str, ...] = ("message_id",),
    scorer: Scorer = keyword_scores,
) -> DataFrame:
    """One row per scored text and candidate: kept columns, category, label_order, score.

    Only texts that pass the unknown guard are scored.
    """
    orders = candidates.orders or tuple(range(len(candidates.names)))
    scores = F.col("__scores")
    per_candidate = F.array(
        *[
            F.struct(F.lit(name).alias("category"), F.lit(order).alias("label_order"), scores[i].alias("score"))
            for i, (name, order) in enumerate(zip(candidates.names, orders))
        ]
    )
    scored = df.where(T.has_text(text_col)).select(*keep, scorer(F.col(text_col), candidates).alias("__scores"))
    return scored.select(*keep, F.inline(per_candidate))
