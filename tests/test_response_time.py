"""First response times against the per-message waits stated in SQL."""

from __future__ import annotations

import pandas as pd

from compare import duck_frame
from supportlens.plans import reports


def _check(got, waits, keys):
    groups = dict(tuple(waits.groupby(keys)))
    assert len(got) == len(groups)
    for row in got.itertuples():
        key = tuple(getattr(row, k) for k in keys)
        seconds = sorted(groups[key]["seconds"].tolist())
        n = len(seconds)
        assert row.n_answered == n
        assert abs(row.mean_seconds - sum(seconds) / n) < 1e-6
        for q, value in ((0.5, row.median_seconds), (0.9, row.p90_seconds)):
            ranks = [i + 1 for i, s in enumerate(seconds) if s == value]
            assert ranks and min(abs(r - q * n) for r in ranks) <= max(1, n / 10_000) + 1


def test_first_response_time_per_brand_and_day(spark, medium_dir):
    got = reports.brand_first_response_time(spark, medium_dir).toPandas()
    waits = duck_frame(medium_dir, reports.FIRST_RESPONSE_SECONDS_SQL)
    got["utc_date"] = pd.to_datetime(got["utc_date"])
    waits["utc_date"] = pd.to_datetime(waits["utc_date"])
    _check(got, waits, ["author_id", "utc_date"])


def test_first_response_time_per_category(spark, medium_dir):
    got = reports.response_time_by_category(spark, medium_dir).toPandas()
    waits = duck_frame(medium_dir, reports.FIRST_RESPONSE_SECONDS_SQL)
    assert set(got["category"]) <= {"billing issue", "shipping problem", "product defect", "customer service", "other", "unknown"}
    _check(got, waits, ["category"])
