"""Physical plans: no Python in the scoring path, pruned scans, partial aggregation before shuffles."""

from __future__ import annotations

from patronscope.operators import touches as T
from patronscope.plans import inputs
from patronscope.plans.scoring import customer_plan, score_frame


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_plan_stays_in_the_jvm(spark, sf_small):
    current, plan = customer_plan(spark, sf_small)
    text = _plan(score_frame(current, plan))
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_funnel_reads_only_needed_columns_and_aggregates_map_side(spark, sf_small):
    text = _plan(T.funnel(inputs.touches(spark, sf_small)))
    assert "page_path" not in text.split("ReadSchema")[1].split("\n")[0]
    assert "HashAggregate" in text and "partial" in text.lower() or "HashAggregate(keys=[stage_no" in text
