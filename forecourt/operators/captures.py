"""Validates and deduplicates landed documents into captures, and queries stored captures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.columns import DUPLICATE, ERROR, SUCCESS, INGESTION_TS
from forecourt.feed import FUEL_FEED, Feed
from forecourt.functions.documents import (
    TOO_LARGE_MESSAGE,
    is_json,
    is_too_large,
    json_list_length,
    strip_byte_order_mark,
)

DELIVERY_COLUMNS = ["delivery_id", "ingestion_id"]


def validate_documents(documents: DataFrame, feed: Feed = FUEL_FEED) -> DataFrame:
    """Add a ``record_count`` to valid documents and an ``error_message`` to invalid ones.

    A valid document is a JSON object whose station list is an array, which may be empty.
    """
    body = strip_byte_order_mark(F.col("body"))
    has_metadata = F.isnotnull("delivery_id") & F.isnotnull(INGESTION_TS)
    error_message = (
        F.when(~has_metadata, "the document has no delivery id or capture time")
        .when(is_json(body), f"the document has no {feed.list_key} array")
        .when(is_too_large(body), TOO_LARGE_MESSAGE)
        .otherwise("the body is not readable JSON")
    )
    return documents.withColumn(
        "record_count", F.when(has_metadata, json_list_length(body, feed.list_key))
    ).withColumn("error_message", F.when(F.isnull("record_count"), error_message))


def summarize_documents(documents: DataFrame, feed: Feed = FUEL_FEED) -> DataFrame:
    """Return each document's identifiers, body length in characters and station record count."""
    body_chars = F.length(strip_byte_order_mark(F.col("body"))).cast("long")
    return validate_documents(documents, feed).select(
        *DELIVERY_COLUMNS, INGESTION_TS, body_chars.alias("body_chars"), "record_count"
    )


def with_ingestion_status(validated: DataFrame, captures: DataFrame) -> DataFrame:
    """Add each document's ``status`` and an ``is_new`` flag for those that still need storing.

    For each ingestion id, the stored delivery is accepted if there is one, otherwise the first
    valid delivery. A document stored by an interrupted run is therefore a success, but not new.
    """
    is_valid = F.isnull("error_message")
    first_deliveries = (
        validated.filter(is_valid)
        .groupBy("ingestion_id")
        .agg(F.min("delivery_id").alias("first"))
    )
    stored_deliveries = captures.groupBy("ingestion_id").agg(
        F.min("delivery_id").alias("stored_from"), F.lit(True).alias("is_stored")
    )
    is_new = F.isnull("is_stored")
    accepted_deliveries = first_deliveries.join(
        stored_deliveries, "ingestion_id", "left"
    ).select(
        F.when(is_new, F.col("first"))
        .otherwise(F.col("stored_from"))
        .alias("delivery_id"),
        "ingestion_id",
        is_new.alias("is_new"),
    )
    status = (
        F.when(~is_valid, ERROR).when(F.isnull("is_new"), DUPLICATE).otherwise(SUCCESS)
    )
    return (
        validated.join(accepted_deliveries, DELIVERY_COLUMNS, "left")
        .withColumn("status", status)
        .fillna({"is_new": False})
    )


def to_raw_captures(validated: DataFrame) -> DataFrame:
    """Convert valid documents to RAW rows, with the whole document as the payload."""
    return validated.select(
        "ingestion_id",
        INGESTION_TS,
        "record_count",
        strip_byte_order_mark(F.col("body")).alias("payload"),
        "source_url",
        "delivery_id",
    )


def get_latest_captures(captures: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` captures, newest first.

    The cutoff is computed from the timestamp column alone and pushed down to the scan, which
    avoids reading the payloads of older captures.
    """
    cutoff = (
        captures.select(INGESTION_TS)
        .orderBy(F.desc(INGESTION_TS))
        .limit(limit)
        .agg(F.min(INGESTION_TS))
        .scalar()
    )
    order_cols = [
        F.desc(INGESTION_TS),
        F.asc_nulls_last("ingestion_id"),
        F.asc_nulls_last("payload"),
    ]
    return (
        captures.filter(F.col(INGESTION_TS) >= cutoff).orderBy(*order_cols).limit(limit)
    )
