"""Streaming sinks with exactly-once semantics for each micro-batch.

Spark replays the last batch after a crash. To make writes idempotent, each batch has a unique
label, which a stored table accepts only once. A stream's checkpoint is stored inside its output
directory, so the two stay in sync.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starcast.session import is_local
from starcast.sources.stored_table import StoredTable
from starcast.storage import scratch_scope

Trigger = Mapping[str, object]

# Process all available data, then stop. Pass ``{"processingTime": "1 minute"}`` to keep running.
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

# Rows may arrive arbitrarily late, so per-key state never expires. Store it on disk, not on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_stream_start_lock = threading.Lock()


def start_foreach_batch(
    stream_df: DataFrame,
    output_dir: str,
    batch_handler: Callable[[DataFrame, str], object],
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch and its label to ``batch_handler``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream_df.sparkSession):
            batch_handler(batch_df, f"batch-{batch_id}")

    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{output_dir}/checkpoint"
    )
    return (
        writer.outputMode(mode).trigger(**trigger).foreachBatch(process_batch).start()
    )


def start_aggregate_upsert(
    aggregates_df: DataFrame,
    table: StoredTable,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Start a streaming aggregation that upserts each batch's updated rows into ``table``."""

    def upsert(updates_df: DataFrame, label: str) -> None:
        if not table.add(updates_df, label):
            # A replayed batch must still be computed, or its state would not be committed.
            updates_df.write.format("noop").mode("append").save()

    with _stream_start_lock, _apply_state_store_defaults(aggregates_df.sparkSession):
        return start_foreach_batch(
            aggregates_df, table.path, upsert, trigger, mode="update"
        )


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings; a query copies them at startup."""
    # Adaptive query execution does not resize state partitions, so use the core count. A cluster
    # may still be scaling up, so it gets at least Spark's shuffle partition count.
    num_partitions = spark.sparkContext.defaultParallelism
    if not is_local(spark):
        num_partitions = max(
            num_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
    defaults = {
        **STATE_STORE_SETTINGS,
        "spark.sql.shuffle.partitions": str(num_partitions),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
