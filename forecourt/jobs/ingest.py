"""Ingest landed documents into RAW, deduplicated by capture id, and log each document's status."""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.feed import FUEL_FEED, Feed
from forecourt.operators.captures import (
    DELIVERY_COLUMNS,
    to_raw_captures,
    validate_documents,
    with_ingestion_status,
)
from forecourt.sources.landing import read_landing_folder
from forecourt.sources.scratch import staged
from forecourt.sources.tables import INGESTION_LOG, RAW, RAW_CAPTURES
from forecourt.sources.warehouse import (
    LoadResult,
    Warehouse,
    repartition_for_parsing,
    generate_load_id,
)

# Default batch size, which bounds the size of the id lists broadcast during ingestion.
MAX_DELIVERIES_PER_BATCH = 100_000


class IngestResult(NamedTuple):
    """Load results for the capture table and the ingestion log."""

    captures: LoadResult
    log: LoadResult


def ingest_folder(
    spark: SparkSession, landing_dir: str, root: str, feed: Feed = FUEL_FEED
) -> IngestResult:
    """Ingest the files in ``landing_dir`` into the warehouse at ``root``."""
    return ingest(Warehouse(spark, root), read_landing_folder(spark, landing_dir), feed)


def ingest(
    warehouse: Warehouse,
    documents_df: DataFrame,
    feed: Feed = FUEL_FEED,
    batch_size: int = MAX_DELIVERIES_PER_BATCH,
) -> IngestResult:
    """Append new, valid documents to RAW. Invalid documents are logged without failing the job.

    Already logged deliveries are skipped by id before any body is read. The rest are processed in
    delivery order, ``batch_size`` at a time, so an interrupted backfill keeps its completed
    batches. Document bodies are never shuffled for a join.
    """
    warehouse.create(RAW)
    load_id = generate_load_id()
    num_fetched = batch_size
    while num_fetched == batch_size:
        pending_ids = (
            find_unlogged_ids(warehouse, documents_df)
            .orderBy(*DELIVERY_COLUMNS)
            .limit(batch_size)
            .toArrow()
        )
        if num_fetched := pending_ids.num_rows:
            _ingest_batch(warehouse, documents_df, pending_ids, feed, load_id)
    return IngestResult(
        LoadResult(warehouse, RAW_CAPTURES, load_id),
        LoadResult(warehouse, INGESTION_LOG, load_id),
    )


def find_unlogged_ids(warehouse: Warehouse, documents_df: DataFrame) -> DataFrame:
    """Return the ids of documents that are not yet in the ingestion log."""
    logged_ids_df = warehouse.read(INGESTION_LOG).select(_delivery_join_key())
    return (
        documents_df.select(_delivery_join_key())
        .join(logged_ids_df, "delivery", "left_anti")
        .select("delivery.*")
    )


def _ingest_batch(
    warehouse: Warehouse,
    documents_df: DataFrame,
    pending_ids: pa.Table,
    feed: Feed,
    load_id: str,
) -> None:
    # The range predicate is pushed down to the scan, which skips older files and row groups.
    id_range = pc.min_max(pending_ids["delivery_id"]).as_py()
    in_range_df = documents_df.filter(
        F.isnull("delivery_id")
        | F.col("delivery_id").between(id_range["min"], id_range["max"])
    )
    ids_df = F.broadcast(warehouse.spark.createDataFrame(pending_ids))
    batch_df = repartition_for_parsing(in_range_df).select("*", _delivery_join_key())
    batch_df = batch_df.join(
        ids_df.select(_delivery_join_key()), "delivery", "left_semi"
    )
    existing_captures_df = warehouse.read(RAW_CAPTURES).join(
        ids_df, "ingestion_id", "left_semi"
    )
    with (
        staged(
            validate_documents(batch_df, feed).drop("delivery", "body", "source_url")
        ) as validated_df,
        staged(with_ingestion_status(validated_df, existing_captures_df)) as status_df,
    ):
        accepted_df = F.broadcast(
            status_df.filter("is_new").select(*DELIVERY_COLUMNS, "record_count")
        )
        warehouse.append(
            RAW_CAPTURES,
            to_raw_captures(in_range_df.join(accepted_df, DELIVERY_COLUMNS)),
            load_id,
        )
        warehouse.append(INGESTION_LOG, status_df, load_id)


def _delivery_join_key() -> Column:
    """Build a null-safe struct join key, since misnamed files have a null delivery id."""
    return F.struct(*DELIVERY_COLUMNS).alias("delivery")
