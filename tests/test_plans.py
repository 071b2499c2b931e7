"""Physical plans: curation stays in built-in expressions and scans read only what they need."""

from __future__ import annotations

import re

from supportlens.plans import curation, labeling, reports


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_curation_has_no_python_window_or_global_sort(spark, small_dir):
    plan = _plan(curation.curate_messages(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert not re.search(r"\bWindow\b", plan)
    assert not re.search(r"Sort \[[^\]]*\], true", plan)


def test_scans_are_pruned(spark, small_dir):
    df = curation.flag_brand_messages(spark, small_dir)
    df.collect()
    schemas = set(re.findall(r"ReadSchema: struct<([^>]*)>", df._jdf.queryExecution().executedPlan().toString()))
    raw_scans = {s for s in schemas if "message_id" in s}
    assert raw_scans == {"message_id:string,author_id:string,inbound:string"}
    labels = reports.label_class_balance(spark, small_dir)
    labels.collect()
    assert "clean_text" not in labels._jdf.queryExecution().executedPlan().toString()


def test_top_terms_limit_each_task_before_the_shuffle(spark, small_dir):
    assert "WindowGroupLimit" in _plan(reports.top_terms_per_category(spark, small_dir))


def test_labeling_runs_in_generated_code(spark, small_dir):
    plan = _plan(labeling.daily_category_counts(spark, small_dir))
    assert "EvalPython" not in plan and "lambdafunction" not in plan
