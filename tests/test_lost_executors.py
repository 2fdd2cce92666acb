"""Tests that jobs return the same rows when executors are lost mid-run.

A local session has no executor to kill, so these tests remove its shuffle outputs and cached blocks instead. This is
equivalent to losing all executors and forces Spark to recompute the data.
"""

from contextlib import contextmanager
from threading import Event, Thread

import pytest

from rentlake.cli import jobs
from tests.support import assert_same_table


@contextmanager
def losing_executors(spark, every_seconds):
    jsc, stop_event = spark.sparkContext._jsc, Event()

    def simulate_executor_loss():
        while not stop_event.wait(every_seconds):
            jsc.env().mapOutputTracker().removeOutputsOnExecutor(jsc.env().executorId())
            for rdd_id in list(jsc.getPersistentRDDs()):
                jsc.env().blockManager().master().removeRdd(rdd_id, False)

    thread = Thread(target=simulate_executor_loss)
    thread.start()
    try:
        yield
        assert thread.is_alive()
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "name",
    [
        "reconcile_streets",
        "link_relisted_properties",
        "refresh_kpi_table",
        "train_price_model",
    ],
)
def test_job_recovers_from_lost_shuffle_outputs_and_cached_blocks(
    spark, sample_data, name
):
    with losing_executors(spark, every_seconds=0.5):
        actual = jobs()[name](spark, sample_data).toArrow()
    assert_same_table(actual, jobs()[name](spark, sample_data).toArrow())
