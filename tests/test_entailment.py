"""Zero-shot labeling through the model-backed scorer, with a stand-in model."""

from __future__ import annotations

import numpy as np

from supportlens.operators import entailment as E
from supportlens.operators import labeling as L

CANDIDATES = L.Candidates(names=("billing issue", "shipping problem", "other"), seed_terms=((), (), ()))


def word_overlap():
    """Stand-in for an NLI model: the entailment logit counts hypothesis words found in the premise.

    Built inside a function so that Spark ships it to Python workers by value.
    """

    def factory():
        def run(premises, hypotheses):
            return np.array(
                [sum(w.strip(".").lower() in p.split() for w in h.split()[3:]) for p, h in zip(premises, hypotheses)],
                dtype=float,
            )

        return run

    return factory


def test_zero_shot_labels_with_stand_in_model(spark):
    # made-up messages
    df = spark.createDataFrame(
        [("my billing is wrong",), ("shipping problem again",), ("",), (None,), ("hello there",)], "clean_text string"
    )
    got = [r.category for r in E.zero_shot_labels(df, CANDIDATES, word_overlap()).collect()]
    assert got == ["billing issue", "shipping problem", "unknown", "unknown", "billing issue"]


def test_scores_are_probabilities_over_candidates(spark):
    df = spark.createDataFrame([(1, "billing billing"), (2, "")], "message_id int, clean_text string")
    scorer = E.entailment_scorer(word_overlap())
    rows = L.scores_long(df, CANDIDATES, scorer=scorer).collect()
    assert len(rows) == 3
    assert abs(sum(r.score for r in rows) - 1.0) < 1e-12
    assert max(rows, key=lambda r: r.score).category == "billing issue"
