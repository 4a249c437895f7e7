"""Streaming sinks that write to a workspace."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from fitloom.plans.execution import SHUFFLE_PARTITIONS_SETTING, get_parallelism
from fitloom.sources.tables import create_local_dataframe
from fitloom.sources.workspace import Workspace

# RocksDB keeps state on disk, so it can exceed executor memory. Only state changes are checkpointed.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def append_stream(
    stream_df: DataFrame,
    workspace: Workspace,
    table: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Append new rows to the Parquet table `<table>/rows` and read back the full table.

    Spark's file sink logs the files of each micro-batch, so readers never see partial or duplicate batches.
    """
    output_path = f"{workspace.location}/{table}/rows"
    _run(
        stream_df.writeStream.format("parquet")
        .option("path", output_path)
        .partitionBy(*partition_by),
        workspace,
        table,
    )
    return workspace.spark.read.schema(stream_df.schema).parquet(output_path)


def replace_stream(
    aggregated_df: DataFrame, workspace: Workspace, table: str
) -> DataFrame:
    """Overwrite `table` with a streaming aggregation's complete output after each micro-batch, and read it back."""
    writer = aggregated_df.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, _: workspace.save(table, batch_df)
    )
    _run(writer, workspace, table)
    return workspace.save_once(table, lambda: create_empty_batch(aggregated_df))


def update_stream(
    stream_df: DataFrame,
    workspace: Workspace,
    table: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Update `table` by calling `process_batch(batch_df, batch_id)` for each micro-batch.

    The last batch may be replayed after a failure, so `process_batch` must be idempotent.
    """
    _run(stream_df.writeStream.foreachBatch(process_batch), workspace, table)


def create_empty_batch(stream_df: DataFrame) -> DataFrame:
    """Create an empty batch DataFrame with the stream's schema."""
    return create_local_dataframe(stream_df.sparkSession, [], stream_df.schema.toDDL())


def _run(writer: DataStreamWriter, workspace: Workspace, table: str) -> None:
    """Process all available data. Defaults are only set during startup, when the query copies the session config."""
    conf = workspace.spark.conf
    defaults = _STATE_STORE_DEFAULTS | {
        SHUFFLE_PARTITIONS_SETTING: str(get_parallelism(workspace.spark))
    }
    missing_settings = [name for name in defaults if conf.get(name, None) is None]
    writer = writer.option(
        "checkpointLocation", f"{workspace.location}/{table}/progress"
    ).trigger(availableNow=True)
    try:
        for name in missing_settings:
            conf.set(name, defaults[name])
        query = writer.start()
    finally:
        for name in missing_settings:
            conf.unset(name)
    query.awaitTermination()
