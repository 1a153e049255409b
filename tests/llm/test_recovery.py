"""Test that results are unchanged when shuffle output is lost, as in an executor failure."""

import threading
from contextlib import contextmanager

import corpus_pipeline
from tests.comparing import collect_tuples

# Spark aborts a stage after several consecutive failures, so space injected failures a few jobs apart.
JOBS_BETWEEN_FAILURES = 5


@contextmanager
def losing_shuffle_output(spark):
    """Repeatedly unregister all shuffle output. Yield a list recording the latest active job ID at each failure."""
    map_output_tracker = spark._jsc.sc().env().mapOutputTracker()
    status_tracker = spark.sparkContext.statusTracker()
    stop_event = threading.Event()
    affected_job_ids = []

    def inject_failures():
        while not stop_event.wait(0.02):
            active_job_id = max(status_tracker.getActiveJobsIds(), default=0)
            if (
                active_job_id
                >= max(affected_job_ids, default=0) + JOBS_BETWEEN_FAILURES
            ):
                map_output_tracker.removeOutputsOnExecutor(
                    spark.conf.get("spark.executor.id")
                )
                affected_job_ids.append(active_job_id)

    thread = threading.Thread(target=inject_failures)
    thread.start()
    try:
        yield affected_job_ids
    finally:
        stop_event.set()
        thread.join()


def test_pipeline_output_is_unchanged_after_repeated_shuffle_loss(spark, data_root):
    expected = collect_tuples(corpus_pipeline.run(spark, f"{data_root}/sf0.001"))
    with losing_shuffle_output(spark) as affected_job_ids:
        actual = collect_tuples(corpus_pipeline.run(spark, f"{data_root}/sf0.001"))
    assert len(affected_job_ids) >= 5 and expected and actual == expected
