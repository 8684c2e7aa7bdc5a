"""File stream sources with explicit schemas, and the query setup shared by all streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from forecourt.sources.landing import (
    FILE_SOURCE,
    files_to_documents,
    read_landing_folder,
)
from forecourt.sources.tables import Table
from forecourt.sources.warehouse import Warehouse

# By default Spark silently skips files that are a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"

# Limit the batch size so that a backfill checkpoints its progress. A single file may exceed it.
MAX_BATCH_BYTES = 16 << 30


class FileSource(NamedTuple):
    """A file stream and a batch reader for all landed files, whether streamed yet or not."""

    stream: DataFrame
    landed: Callable[..., DataFrame]


def read_landing_stream(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> FileSource:
    """Stream documents from a landing folder, with at most ``max_files`` per batch."""
    files = _create_stream_reader(spark, max_files).load(folder, **FILE_SOURCE)
    return FileSource(
        files_to_documents(files), lambda: read_landing_folder(spark, folder)
    )


def read_table_stream(
    warehouse: Warehouse, table: Table, max_files: int | None = None
) -> FileSource:
    """Stream the existing and newly appended rows of an append-only table.

    For a daily table, ``landed`` accepts a start timestamp.
    """
    reader = _create_stream_reader(warehouse.spark, max_files).schema(table.ddl)
    return FileSource(
        reader.parquet(warehouse.file_pattern(table)),
        lambda since=None: warehouse.read_period(table, since, None),
    )


def start(
    source: FileSource,
    process_batch: Callable[[DataFrame], object],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch`` on each micro-batch.

    ``every`` is the trigger interval; without it, the query processes all available data and stops.
    If ``process_batch`` raises, the query stops and the batch is retried on the next start from the
    same ``checkpoint``, which must be a folder that outlives the application.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        source.stream.writeStream.foreachBatch(lambda batch, _: process_batch(batch))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def _create_stream_reader(
    spark: SparkSession, max_files: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    if max_files:
        return reader.option("maxFilesPerTrigger", max_files)
    return reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
