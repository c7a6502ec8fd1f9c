"""Test that concurrent steps inherit the caller's job properties and propagate exceptions."""

import threading
import time

import pytest

from leaguetally.session import run_concurrently


def test_steps_run_concurrently_and_inherit_job_properties(spark):
    barrier = threading.Barrier(2, timeout=30)
    sc = spark.sparkContext

    def run_step(num_rows: int) -> tuple:
        barrier.wait()
        return spark.range(num_rows).count(), sc.getLocalProperty("league.job")

    sc.setLocalProperty("league.job", "weekly")
    try:
        assert run_concurrently(spark, lambda: run_step(3), lambda: run_step(1)) == [
            (3, "weekly"),
            (1, "weekly"),
        ]
    finally:
        sc.setLocalProperty("league.job", None)


def test_exception_is_raised_after_other_steps_complete(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(time.sleep(0.2))
        )
    assert completed
