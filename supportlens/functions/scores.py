"""Column expressions over per-class score arrays: softmax, arg-max, rounding, response JSON.

All are higher-order array functions evaluated inside the JVM, so scoring a
row never leaves generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def softmax(scores: Column) -> Column:
    """exp(s_i) / sum_j exp(s_j); the maximum is subtracted first so large scores cannot overflow."""
    top = F.array_max(scores)
    shifted = F.transform(scores, lambda x: F.exp(x - top))
    total = F.aggregate(shifted, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(shifted, lambda x: x / total)


def argmax(values: Column) -> Column:
    """Zero-based index of the largest entry; the first one wins a tie."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def pick(labels: Sequence[str], index: Column) -> Column:
    """Label name at a zero-based index."""
    return F.element_at(F.array(*[F.lit(x) for x in labels]), index + 1)


def round_half_even(value: Column, digits: int = 3) -> Column:
    """Round to `digits` places with exact halves going to the even neighbour (0.3125 gives 0.312)."""
    return F.bround(value.cast("double"), digits)


def round_single_precision(value: Column, digits: int = 3) -> Column:
    """Narrow to a 32-bit float first, as a model's output is, then round half to even."""
    return F.bround(value.cast("float").cast("double"), digits)


def response_json(label: Column, confidence: Column) -> Column:
    """The prediction endpoint's body: {"label": ..., "confidence": ...}."""
    return F.to_json(F.struct(label.alias("label"), confidence.alias("confidence")))
