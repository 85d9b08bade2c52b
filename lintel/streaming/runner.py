"""Helpers for running and checkpointing streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from lintel.storage import Folder

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def build_checkpointed_writer(stream_df: DataFrame, folder: Folder) -> DataStreamWriter:
    """Build a stream writer that checkpoints its offsets and state under `folder`."""
    return stream_df.writeStream.option("checkpointLocation", folder.child("progress"))


def run_available_now(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run, then stop.

    Uses RocksDB unless the session configures a state store provider. Deduplicating arbitrarily
    late records requires keeping every key in state, which must not be limited by executor heap.
    """
    is_unset = spark.conf.get(STATE_STORE_SETTING, None) is None
    if is_unset:
        spark.conf.set(STATE_STORE_SETTING, ROCKSDB_PROVIDER)
    try:
        writer.trigger(availableNow=True).start().awaitTermination()
    finally:
        if is_unset:
            spark.conf.unset(STATE_STORE_SETTING)
