"""Streaming sinks that apply each micro-batch to the output tables exactly once."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from riskweave.execution import (
    default_settings,
    is_local,
    resolve_output_path,
    create_single_partition_df,
)
from riskweave.sources import files
from riskweave.sources.keyed import KeyedTables

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def run_stream(
    spark: SparkSession, writer: DataStreamWriter, output: str, interval: str | None
) -> None:
    """Run a streaming query, checkpointed under ``output``, until it catches up or is stopped."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with default_settings(
        spark, _state_store_settings(spark, keeps_running=bool(interval))
    ):
        query = (
            writer.option("checkpointLocation", f"{output}/progress")
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def commit_batches(
    stream: DataFrame,
    tables: KeyedTables,
    process_batch: Callable[[DataFrame], None],
    interval: str | None,
) -> None:
    """Upsert each micro-batch into ``tables`` with ``process_batch``, using one commit per batch.

    Each commit records its batch ID, so replaying a batch after a restart is idempotent.
    A stream that has lost its checkpoint is rejected, because its batch IDs would restart at zero.
    """
    spark = stream.sparkSession
    output = tables.location

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(files.read_text(spark, f"{output}/progress/metadata"))[
            "id"
        ]
        if tables.progress.get("stream", stream_id) != stream_id:
            raise RuntimeError(
                f"The progress under {output} is not that of the tables there."
            )
        if batch_id > tables.progress.get("batch", -1):
            with tables.commit({"stream": stream_id, "batch": batch_id}):
                process_batch(batch_df)
        else:
            # Evaluate the replayed batch anyway, or the state store will not advance.
            batch_df.write.format("noop").mode("append").save()

    run_stream(
        spark,
        stream.writeStream.outputMode("update").foreachBatch(commit_batch),
        output,
        interval,
    )


def upsert_stream(
    stream: DataFrame,
    table: str,
    key: str,
    output: str | None,
    interval: str | None,
    changes: Callable[
        [DataFrame, KeyedTables], DataFrame
    ] = lambda batch_df, tables: batch_df,
    action: str = "update",
) -> DataFrame:
    """Upsert the result of ``changes`` for each micro-batch into ``table``, and return the table."""
    spark = stream.sparkSession
    tables = KeyedTables(spark, resolve_output_path(spark, output), {table: key})

    def upsert_batch(batch_df: DataFrame) -> None:
        tables.upsert(
            table, changes(batch_df, tables).withColumn("action", F.lit(action))
        )

    commit_batches(stream, tables, upsert_batch, interval)
    if not tables.has(table):
        return changes(create_single_partition_df(spark, [], stream.schema), tables)
    return tables.read(table)


def _state_store_settings(
    spark: SparkSession, keeps_running: bool
) -> dict[str, object]:
    """Return the default state store settings, which the session config can override.

    State has one row per customer or request, so it is stored on disk in RocksDB. Stores on the same
    executor share a memory budget and do not preallocate disk space. The number of state partitions
    is fixed for the lifetime of the stream, so there should be at least one per core.
    """
    num_cores = spark.sparkContext.defaultParallelism
    partitions_key = "spark.sql.shuffle.partitions"
    return {
        f"{_STATE_STORE_CONF_PREFIX}.providerClass": _ROCKSDB_PROVIDER,
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": keeps_running,
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.boundedMemoryUsage": True,
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.allowFAllocate": False,
        partitions_key: (
            num_cores
            if is_local(spark)
            else max(num_cores, int(spark.conf.get(partitions_key)))
        ),
    }
