"""Helpers for reading the update feed and writing micro-batches with exactly-once semantics."""

import re
from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from patientfold.sources.batch_store import Batch, BatchStore
from patientfold.sources.extracts import SCHEMAS, UPDATES
from patientfold.sources.files import join_path, is_file
from patientfold.sources.scratch import is_local, new_scratch_path, temporary_scratch
from patientfold.sources.session import unless_set

# Deduplication state retains message ids indefinitely, so store it on disk with RocksDB.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_session_conf_lock = Lock()


def read_feed(spark: SparkSession, path: str, files_per_batch: int = 1000) -> DataFrame:
    """Read messages from a Parquet file or directory as a streaming DataFrame."""
    reader = spark.readStream.schema(SCHEMAS[UPDATES]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source requires a directory or glob, so convert a single file path to a glob matching only that file.
    return reader.parquet(
        re.sub(r"[^/]+\Z", r"{\g<0>}", path) if is_file(spark, path) else path
    )


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a streaming query with its checkpoint in `output_dir`, so checkpoint and output share a lifecycle.

    The query runs at `trigger_interval`, such as "1 minute". If unset, it processes all available data and stops.
    """
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    defaults = dict(_ROCKSDB_STATE_CONF)
    if is_local(spark):
        # Each shuffle partition has its own state store, and these partitions are never coalesced.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    # The query copies the session config at startup, so the defaults can be unset afterwards.
    with _session_conf_lock, unless_set(spark, defaults):
        return writer.option(
            "checkpointLocation", join_path(output_dir, "_checkpoint")
        ).start()


def start_batch_writer(
    stream_df: DataFrame,
    store: BatchStore,
    write_batch: Callable[[DataFrame, Batch], object],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Commit each micro-batch as one batch of `store` using `write_batch`. Batch 0 is reserved for initial state."""

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id + 1 <= store.last_batch():
            # The query stopped after the store committed but before Spark did. Replay only to rebuild Spark's state.
            batch_df.write.format("noop").mode("append").save()
            return
        with temporary_scratch(store.spark), store.new_batch(batch_id + 1) as batch:
            write_batch(batch_df, batch)

    return start(
        store.spark,
        stream_df.writeStream.outputMode("update").foreachBatch(commit_batch),
        store.path,
        trigger_interval,
    )


def materialize_micro_batch(batch_df: DataFrame, spark: SparkSession) -> DataFrame:
    """Materialize a micro-batch in the `spark` session to avoid recomputation and enable size statistics and AQE."""
    path = new_scratch_path(spark, "micro-batch")
    batch_df.write.parquet(path)
    return spark.read.schema(batch_df.schema).parquet(path)
