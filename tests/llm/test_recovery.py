"""Tests that corpus query results are unchanged by lost shuffle output, as on executor failure."""

from contextlib import contextmanager
from threading import Event, Thread

import pytest

from tests.llm.corpus import collect_multiset
from wattmill.core.session import overridden
from wattmill.llm import queries

# Spark aborts a stage after four consecutive failed attempts.
NUM_FAILURES = 3


@contextmanager
def losing_shuffles(spark):
    """Unregister all shuffle output whenever a new stage is running with tasks still pending."""
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark.sparkContext.statusTracker()
    stop_event, disrupted_stage_ids = Event(), set()

    def inject_failures():
        while len(disrupted_stage_ids) < NUM_FAILURES and not stop_event.wait(0.02):
            for stage in filter(
                None, map(tracker.getStageInfo, tracker.getActiveStageIds())
            ):
                num_started = stage.numActiveTasks + stage.numCompletedTasks
                if (
                    0 < num_started < stage.numTasks
                    and stage.stageId not in disrupted_stage_ids
                ):
                    spark_env.mapOutputTracker().removeOutputsOnExecutor(
                        spark_env.executorId()
                    )
                    disrupted_stage_ids.add(stage.stageId)
                    break

    thread = Thread(target=inject_failures)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
    assert disrupted_stage_ids


@pytest.mark.parametrize(
    "query", [queries.repeated_passages, queries.source_mix, queries.token_files]
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, ordinary, at_scale, query
):
    expected = collect_multiset(query(spark, ordinary), "*")
    with overridden(spark, {"spark.sql.shuffle.partitions": "12"}), losing_shuffles(
        spark
    ):
        assert collect_multiset(query(spark, ordinary), "*") == expected
