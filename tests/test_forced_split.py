"""Jobs whose per-key tables are too big to broadcast still give whole, exact results.

The broadcast limit is set to zero and the hot-key cap low, so every join of a
per-key table goes through the hot-key split on the odd tables.
"""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from supportlens.operators import joins as J
from supportlens.plans import curation, reports, training

JOBS = [
    (curation, "flag_brand_messages"),
    (reports, "repeat_contacts"),
    (reports, "conversation_threads"),
    (reports, "unanswered_by_brand"),
    (reports, "brand_reply_backlog"),
    (training, "tokenize_fixed_length"),
]


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_split_path_matches_sql(spark, odd_dir, monkeypatch, module, name):
    monkeypatch.setattr(J, "BROADCAST_ROW_LIMIT", 0)
    monkeypatch.setattr(J, "MAX_HOT_KEYS", 20)
    job = getattr(module, name)
    assert_same_rows(job(spark, odd_dir), odd_dir, getattr(module, name.upper() + "_SQL"))
