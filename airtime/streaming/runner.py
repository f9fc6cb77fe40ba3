"""Run checkpointed streaming queries with a ``foreachBatch`` handler."""

import logging
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airtime.operators.skew import get_shuffle_partitions
from airtime.session import session_settings
from airtime.sources.sinks import Sink
from airtime.sources.versioned import Step
from airtime.workspace import cached, scratch_folder

log = logging.getLogger(__name__)

DEFAULT_INTERVAL = "10 seconds"

_RECORDS_PER_TASK = 250_000
_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_CONF = {
    _STATE_PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint location and trigger interval of a streaming query.

    If ``interval`` is None, the query processes all available input and then stops.
    """

    checkpoint: str
    interval: str | None = DEFAULT_INTERVAL


def skip_empty_batch(handler: Sink) -> Sink:
    """Wrap ``handler`` to cache each batch, log its record count, and skip it if empty.

    While a large batch is processed, scan and shuffle parallelism is raised to bound task size.
    """

    def wrapper(batch: DataFrame, step: Step) -> None:
        with cached(batch):
            record_count = batch.count()
            log.info("Batch %d: %d records", step.number, record_count)
            if record_count:
                with session_settings(
                    batch.sparkSession, _get_batch_conf(batch, record_count)
                ):
                    handler(batch, step)

    return wrapper


def _get_batch_conf(batch: DataFrame, record_count: int) -> dict[str, str]:
    """Return Spark config overrides that give a large batch more tasks instead of larger ones.

    Adaptive query execution never adds partitions to an aggregation, and it coalesces them by
    compressed size, which is far smaller than the memory their rows need in hash tables.
    """
    if record_count <= _RECORDS_PER_TASK:
        return {}
    num_tasks = math.ceil(record_count / _RECORDS_PER_TASK)
    min_partitions = str(
        max(num_tasks, batch.sparkSession.sparkContext.defaultParallelism)
    )
    return {
        "spark.sql.shuffle.partitions": str(
            max(num_tasks, get_shuffle_partitions(batch))
        ),
        "spark.sql.adaptive.coalescePartitions.minPartitionNum": min_partitions,
        "spark.sql.files.minPartitionNum": min_partitions,
    }


def start_batches(
    stream: DataFrame,
    handler: Sink,
    settings: StreamSettings,
    output_mode: str = "append",
) -> StreamingQuery:
    """Pass each non-empty batch to ``handler``; the checkpoint advances only after it returns.

    A failed batch is replayed with the same ``Step``, which sinks and tables use to make their
    writes idempotent.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        skip_empty_batch(handler)(batch, Step(query_id, batch_id))

    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    with _use_rocksdb_state_store(stream.sparkSession):
        return writer.option("checkpointLocation", settings.checkpoint).start()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in the block, unless another is configured."""
    unset_keys = [
        key for key in _ROCKSDB_STATE_CONF if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_STATE_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_to_completion(
    spark: SparkSession, start_query: Callable[..., StreamingQuery], *inputs: object
) -> str:
    """Run ``start_query(*inputs, output, settings)`` on all available input; return ``output``."""
    output = scratch_folder(spark, "stream")
    start_query(
        *inputs, output, StreamSettings(f"{output}/checkpoint", interval=None)
    ).awaitTermination()
    return output
