"""Helpers for reading a landing folder as a stream and writing a stream to a stored table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from creditloom.session import WIDE_ROW_SETTINGS, default_settings
from creditloom.sources.schemas import COLUMN_TYPES
from creditloom.sources.tables import standardize
from creditloom.storage import files
from creditloom.storage.keyed import KeyedTable
from creditloom.storage.versioned import AppendTable

# Late data must not be dropped, so state grows with key cardinality. Use RocksDB to keep it on disk.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_table_stream(
    spark: SparkSession, folder: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream a source table from the Parquet files in a landing folder.

    The schema is inferred from existing files, including extra columns, or defaults to the table's declared schema.
    """
    if files.size(spark, folder):
        schema = spark.read.parquet(folder).schema
    else:
        schema = ", ".join(
            f"{name} {dtype}" for name, dtype in COLUMN_TYPES[table_name].items()
        )
    return standardize(
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


@dataclass(frozen=True)
class StreamJob:
    """A running streaming query and its sink table."""

    query: StreamingQuery
    table: AppendTable | KeyedTable

    def finish(self) -> DataFrame:
        """Wait for the query to terminate, then read the sink table."""
        self.query.awaitTermination()
        return self.table.read()


def start(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch's new or updated rows to ``write_batch``, which must be idempotent on replay.

    Checkpoints are stored in ``folder``, so restarting with the same folder resumes the query. Without a
    trigger ``interval`` such as ``"1 minute"``, the query stops after processing all available data.
    """
    writer = stream.writeStream.outputMode("update").foreachBatch(write_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    # A streaming query copies the session configuration when it starts.
    with default_settings(
        stream.sparkSession, {**WIDE_ROW_SETTINGS, **_STATE_STORE_SETTINGS}
    ):
        return writer.option("checkpointLocation", f"{folder}/progress").start()


def start_upsert_stream(
    stream: DataFrame, key: str, folder: str, interval: str | None = None
) -> StreamJob:
    """Upsert a streaming aggregation's updated rows into a table. Replaying a batch is idempotent."""
    table = KeyedTable(stream.sparkSession, f"{folder}/table", [key])
    return StreamJob(
        start(stream, lambda df, _: table.upsert(df), folder, interval), table
    )


def start_append_stream(
    stream: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    folder: str,
    interval: str | None = None,
) -> StreamJob:
    """Append each transformed micro-batch to a table. Replays are deduplicated by batch ID."""
    table = AppendTable(stream.sparkSession, f"{folder}/table")
    return StreamJob(
        start(
            stream,
            lambda df, batch_id: table.append(transform(df), batch_id),
            folder,
            interval,
        ),
        table,
    )
