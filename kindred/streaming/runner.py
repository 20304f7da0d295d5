"""Run batch logic on each micro-batch of a stream."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kindred.plans.scratch import scratch_folder
from kindred.settings import COMPRESSION
from kindred.sources.versioned import MicroBatch

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval of a streaming query.

    With an `interval`, such as "1 minute", the query runs until stopped. Without one, it processes all
    available data and terminates; restarting it with the same `checkpoint` resumes from there.
    """

    checkpoint: str
    interval: str | None = None


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context, unless a provider is already configured."""
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None):
        yield
        return
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_KEY)


def for_each_batch(
    stream: DataFrame,
    config: StreamConfig,
    handler: Callable[[DataFrame, MicroBatch], None],
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `handler` on each micro-batch. The last batch may be replayed after a restart.

    Each batch is materialized first, so `handler` can read it repeatedly and use adaptive query execution,
    which stateful streams disable. Intermediate tables are deleted when the batch completes.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = MicroBatch(
            spark.sparkContext.getLocalProperty("sql.streaming.queryId"), batch_id
        )
        with scratch_folder(spark) as folder:
            batch_df.write.parquet(f"{folder}/batch", compression=COMPRESSION)
            handler(
                spark.read.schema(batch_df.schema).parquet(f"{folder}/batch"), batch
            )

    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _use_rocksdb_state_store(spark):
        return writer.start(checkpointLocation=config.checkpoint)
