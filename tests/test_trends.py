"""Rising words against a plain count, moods by brand, and topics that hang together."""

from __future__ import annotations

import datetime
import math
import random

import pytest

from supportlens.operators import labeling as L


def _cosine(a, b):
    return sum(n * b[w] for w, n in a.items()) / math.sqrt(sum(n * n for n in a.values()) * sum(n * n for n in b.values()))


@pytest.mark.parametrize("names", [None, [], ()])
def test_default_candidates(names):
    assert L.named_candidates(names) == L.named_candidates(list(L.DEFAULT_NAMES))
    assert L.named_candidates(["late bus", "other"]).seed_terms == (("late", "bus"), ())
