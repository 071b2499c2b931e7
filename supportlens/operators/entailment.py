"""Zero-shot scores from a natural-language-inference model.

Each candidate category becomes a hypothesis ("This example is {label}."),
the message is the premise, and the model's entailment logits for one text
are soft-maxed across the candidates (Yin, Hay and Roth, 2019). The result
has the shape of any scorer in `supportlens.operators.labeling`: one score
per candidate, in candidate order, so `classify` and `scores_long` take it
unchanged.

Scoring runs in an iterator pandas UDF: Arrow batches of texts reach one
Python worker at a time, the model is loaded once per worker process and
reused for every batch, and texts are sent to the model in small batches.
The default model runner uses an ONNX export of the model and its
`tokenizer.json`; ship both to executors (for example with
`SparkContext.addFile`) and pass their folder.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from supportlens.operators.labeling import Candidates, Scorer, classify

HYPOTHESIS = "This example is {}."

# (premises, hypotheses) -> entailment logit per pair
EntailmentRunner = Callable[[Sequence[str], Sequence[str]], np.ndarray]

_RUNNERS: dict[object, EntailmentRunner] = {}


class OnnxEntailment:
    """Loads an ONNX NLI model and its tokenizer from `model_dir` on first use.

    `model_dir` holds `model.onnx`, `tokenizer.json` and optionally
    `config.json`, whose `label2id` names the entailment logit.
    """

    def __init__(self, model_dir: str, max_length: int = 256, batch_size: int = 16):
        self.model_dir = model_dir
        self.max_length = max_length
        self.batch_size = batch_size

    def __call__(self) -> EntailmentRunner:
        import onnxruntime
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(os.path.join(self.model_dir, "tokenizer.json"))
        tokenizer.enable_truncation(self.max_length)
        tokenizer.enable_padding()
        session = onnxruntime.InferenceSession(
            os.path.join(self.model_dir, "model.onnx"), providers=["CPUExecutionProvider"]
        )
        entail = _entailment_index(self.model_dir)
        inputs = {i.name for i in session.get_inputs()}

        def run(premises: Sequence[str], hypotheses: Sequence[str]) -> np.ndarray:
            out = []
            for start in range(0, len(premises), self.batch_size):
                end = start + self.batch_size
                pairs = list(zip(premises[start:end], hypotheses[start:end]))
                enc = tokenizer.encode_batch(pairs)
                feed = {
                    "input_ids": np.array([e.ids for e in enc], dtype=np.int64),
                    "attention_mask": np.array([e.attention_mask for e in enc], dtype=np.int64),
                }
                if "token_type_ids" in inputs:
                    feed["token_type_ids"] = np.array([e.type_ids for e in enc], dtype=np.int64)
                logits = session.run(None, {k: v for k, v in feed.items() if k in inputs})[0]
                out.append(logits[:, entail])
            return np.concatenate(out) if out else np.zeros(0)

        return run


def _entailment_index(model_dir: str) -> int:
    path = os.path.join(model_dir, "config.json")
    if os.path.exists(path):
        with open(path) as f:
            label2id = json.load(f).get("label2id", {})
        for name, idx in label2id.items():
            if name.lower().startswith("entail"):
                return int(idx)
    return 2


def _runner(factory) -> EntailmentRunner:
    key = getattr(factory, "model_dir", None) or id(factory)
    if key not in _RUNNERS:
        _RUNNERS[key] = factory()
    return _RUNNERS[key]


def _softmax(x: np.ndarray) -> np.ndarray:
    z = np.exp(x - x.max(axis=1, keepdims=True))
    return z / z.sum(axis=1, keepdims=True)


def entailment_scorer(factory: Callable[[], EntailmentRunner], hypothesis: str = HYPOTHESIS) -> Scorer:
    """A scorer running an NLI model; `factory()` builds the model runner once per worker.

    Null and empty texts get no model call (the unknown guard handles them),
    since Spark may still hand guarded rows to the function.
    """

    def scorer(text: Column, candidates: Candidates) -> Column:
        labels = list(candidates.names)
        hypotheses = [hypothesis.format(label) for label in labels]

        @F.pandas_udf(ArrayType(DoubleType()))
        def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            run = _runner(factory)
            k = len(labels)
            for texts in batches:
                usable = texts.fillna("").astype(str).tolist()
                picked = [i for i, t in enumerate(usable) if t]
                result: list = [None] * len(usable)
                if picked:
                    premises = [usable[i] for i in picked for _ in range(k)]
                    logits = np.asarray(run(premises, hypotheses * len(picked)), dtype=float).reshape(len(picked), k)
                    for i, row in zip(picked, _softmax(logits)):
                        result[i] = row.tolist()
                yield pd.Series(result, index=texts.index, dtype=object)

        return score(text)

    return scorer


def zero_shot_labels(df, candidates: Candidates, factory, text_col: str = "clean_text"):
    """`df` plus `category`: 'unknown' for null or empty text, else the most entailed candidate."""
    return classify(df, candidates, text_col, scorer=entailment_scorer(factory))

