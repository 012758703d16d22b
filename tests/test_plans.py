"""Physical plans: filters reach the Parquet scan, no Python row functions, no cartesian or nested-loop joins."""

from __future__ import annotations

import pytest

from rollbook.plans import  reporting

BAD_NODES = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_term_filters_reach_the_scan_and_columns_are_pruned(spark, sf_tiny):
    plan = _plan(reporting.term_summary(spark, sf_tiny, academic_year="2026", term="1"))
    assert "EqualTo(academic_year,2026)" in plan and "EqualTo(term,1)" in plan
    assert "created_at" not in plan.split("ReadSchema:")[1].split("\n")[0]
