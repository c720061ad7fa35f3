import time

import pytest

from snapmart.session import run_concurrently


def test_jobs_inherit_local_properties_and_preserve_result_order(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "nightly")
    results = run_concurrently(
        spark, lambda n: (n, sc.getLocalProperty("owner")), [1, 2]
    )
    assert results == [(1, "nightly"), (2, "nightly")]


def test_failure_is_raised_after_other_jobs_complete(spark):
    results = []

    def job(seconds):
        time.sleep(seconds)
        results.append(1 / seconds)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, job, [0, 0.25])
    assert results == [4]
