"""Physical-plan checks: no cartesian products and no row-at-a-time Python in the close."""

from __future__ import annotations

import os

import pytest

from settlr import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    return jobs.Inputs(spark, os.path.join(data_dir, "sf0.001"))


@pytest.mark.parametrize("name", ["client_billing", "settlement_ledger", "plant_performance"])
def test_close_plans_stay_in_the_jvm(inputs, name):
    plan = _plan(getattr(inputs, name))
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_report_plan_uses_an_equi_join_for_tiers(inputs):
    plan = _plan(jobs.build_report_rows(inputs))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BroadcastHashJoin" in plan


def test_scans_read_only_needed_columns(inputs):
    plan = _plan(inputs.client_billing)
    assert "pix_code" not in plan and "receiver_name" not in plan
