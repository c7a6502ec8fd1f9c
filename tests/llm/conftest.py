"""Fixture that captures the physical plans executed by the corpus operators."""

import re

import pytest


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture each checkpoint's physical plan; fail on Cartesian products, nested loop joins or row-wise Python UDFs."""
    df_class = type(spark.range(0))
    captured_plans = []
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df):
        captured_plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    yield captured_plans
    assert captured_plans and not re.search(
        "Cartesian|NestedLoop|BatchEvalPython", "".join(captured_plans)
    )
