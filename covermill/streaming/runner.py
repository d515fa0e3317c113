"""Runner for streaming queries that write to a published table."""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from covermill.sources.published import PublishedTable

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_query_start_lock = threading.Lock()


def process_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    table: PublishedTable,
    poll_seconds: int | None = None,
) -> None:
    """Call ``process_batch`` with each micro-batch's new or updated rows and the batch name.

    After a failure the last batch is replayed under the same name, so ``process_batch`` must be
    idempotent. The checkpoint is stored under the table's path, so the two cannot be separated.

    Args:
        poll_seconds: Keep running and poll for new files at this interval. By default the call
            returns once all available data has been processed.
    """
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(batch_df, f"batch-{batch_id}")
        )
        .option("checkpointLocation", f"{table.path}/checkpoint")
    )
    if poll_seconds:
        writer = writer.trigger(processingTime=f"{poll_seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    query = _start_with_rocksdb_default(stream.sparkSession, writer)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _start_with_rocksdb_default(
    spark: SparkSession, writer: DataStreamWriter
) -> StreamingQuery:
    """Start the query, defaulting to RocksDB because state without a watermark outgrows the heap."""
    with _query_start_lock:
        if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None):
            return writer.start()
        spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
        try:
            return writer.start()
        finally:
            spark.conf.unset(_STATE_STORE_PROVIDER_KEY)
