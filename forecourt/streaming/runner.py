"""Shared streaming helpers for file sources, checkpoints and triggers.

Each job returns its started query. With ``every=None`` it processes all available data and stops, which
suits a scheduler; with a trigger interval such as ``"5 minutes"`` it keeps running. In both cases a restart
resumes from a checkpoint stored in the warehouse, alongside the tables it describes.

No job sets an event-time watermark: sales are booked months late and none may be dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from forecourt.runtime.scratch import scratch_scope
from forecourt.sources.tables import LoadMarker
from forecourt.sources.warehouse import Warehouse

# By default Spark ignores files modified over a week before the newest one, which could skip late-arriving files.
_MAX_FILE_AGE = "36500d"


def create_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that reads at most ``files_per_batch`` new files per trigger and defers the rest."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files under ``path`` recursively as a stream."""
    return (
        create_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(path, recursiveFileLookup=True)
    )


def append_to_folder(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    folder: str,
    every: str | None,
) -> StreamingQuery:
    """Append a stream to a Parquet folder. Spark's file sink gives readers exactly-once semantics."""
    return _start_query(
        warehouse,
        name,
        stream_df.writeStream.format("parquet").option("path", folder),
        every,
    )


def for_each_batch(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    batch_fn: Callable[[DataFrame, LoadMarker], None],
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run a batch job on each micro-batch.

    After an interruption Spark replays the last batch with the same load marker. ``batch_fn`` must either be
    idempotent or commit the marker with its output.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            batch_fn(batch_df, LoadMarker(f"stream/{name}", batch_id))

    warehouse.set_up()
    return _start_query(
        warehouse,
        name,
        stream_df.writeStream.outputMode(output_mode).foreachBatch(run_batch),
        every,
    )


def _start_query(
    warehouse: Warehouse, name: str, writer: DataStreamWriter, every: str | None
) -> StreamingQuery:
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", f"{warehouse.root}/_streams/{name}"
    ).start()
