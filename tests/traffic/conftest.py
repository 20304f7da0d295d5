from collections.abc import Callable, Iterator

import pytest


@pytest.fixture
def shuffled(spark) -> Iterator[Callable[[], int]]:
    """Yield a function that returns the shuffle bytes written since its last call.

    Automatic broadcast joins are disabled so that, as in a large job, only explicitly hinted tables are broadcast.
    """
    metrics = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    counter, total_bytes = (
        metrics.metricRegistry().getCounters()["shuffleBytesWritten"],
        0,
    )

    def get_shuffle_bytes_delta() -> int:
        nonlocal total_bytes
        previous_bytes, total_bytes = total_bytes, counter.getCount()
        return total_bytes - previous_bytes

    get_shuffle_bytes_delta()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield get_shuffle_bytes_delta
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def many_tasks(monkeypatch) -> None:
    """Simulate cluster parallelism, where a set's rows span partitions and no longer compress together."""
    monkeypatch.setattr("kindred.plans.partitioning.parallelism", lambda spark: 48)
