"""Queries over landed documents and RAW captures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.columns import PRICE, INGESTION_TS
from forecourt.feed import FUEL_FEED
from forecourt.functions.documents import (
    extract_json_text,
    extract_json_value,
    json_list_length,
)
from forecourt.functions.prices import parse_decimal_comma
from forecourt.operators import captures, listings
from forecourt.sources.tables import FEED_DOCUMENTS, RAW_CAPTURES
from forecourt.sources.warehouse import Warehouse

# Default top-level payload fields, keyed by output column name.
PAYLOAD_FIELDS = {"fecha_text": "Fecha", "precio_gasoleo_a": "Precio Gasóleo A"}

_LISTING = ["ingestion_id", INGESTION_TS, "pos"]


def capture_validate(spark: SparkSession, root: str) -> DataFrame:
    """Return each landed document's station count or validation error."""
    return _read_validated_documents(spark, root).select(
        *captures.DELIVERY_COLUMNS, INGESTION_TS, "record_count", "error_message"
    )


def capture_envelope(spark: SparkSession, root: str) -> DataFrame:
    """Convert each valid document to a RAW capture row, including its full payload."""
    return captures.to_raw_captures(
        _read_validated_documents(spark, root).filter(F.isnotnull("record_count"))
    )


def capture_span(spark: SparkSession, root: str) -> DataFrame:
    """Return the number of stored captures and the earliest and latest capture times."""
    return _read_captures(spark, root).agg(
        F.count("*").alias("num_capturas"),
        F.min(INGESTION_TS).alias("primera_captura"),
        F.max(INGESTION_TS).alias("ultima_captura"),
    )


def latest_capture(spark: SparkSession, root: str) -> DataFrame:
    """Return the latest capture time, or null if there are no captures."""
    return _read_captures(spark, root).agg(F.max(INGESTION_TS).alias(INGESTION_TS))


def capture_count_check(spark: SparkSession, root: str) -> DataFrame:
    """Compare each capture's recorded station count with its JSON array length, latest first."""
    json_record_count = json_list_length(F.col("payload"), FUEL_FEED.list_key).alias(
        "json_record_count"
    )
    # A global sort reads its input twice, so rebalance first to avoid parsing the JSON twice.
    return (
        _read_captures_for_parsing(spark, root)
        .select(
            "ingestion_id",
            INGESTION_TS,
            "record_count",
            json_record_count,
            "source_url",
        )
        .hint("rebalance")
        .withColumn("counts_agree", F.equal_null("record_count", "json_record_count"))
        .orderBy(F.desc(INGESTION_TS))
    )


def latest_first_station(spark: SparkSession, root: str) -> DataFrame:
    """Return the latest capture's first station element, to inspect the current feed schema."""
    payload = F.col("payload")
    first_station_path = [FUEL_FEED.list_key, 0]
    station_json = F.to_json(extract_json_value(payload, first_station_path, "variant"))
    return captures.get_latest_captures(_read_captures(spark, root), 1).select(
        "ingestion_id",
        INGESTION_TS,
        extract_json_text(payload, [*first_station_path, FUEL_FEED.id_field]).alias(
            "ideess"
        ),
        F.nullif(station_json, F.lit("null")).alias("station_json"),
    )


def payload_field_recent(
    spark: SparkSession,
    root: str,
    fields: dict[str, str] | None = None,
    count: int = 20,
) -> DataFrame:
    """Extract top-level payload fields from the latest captures as strings.

    ``fields`` maps output column names to JSON keys.
    """
    field_cols = (
        extract_json_text(F.col("payload"), [key]).alias(name)
        for name, key in (fields or PAYLOAD_FIELDS).items()
    )
    latest_captures = captures.get_latest_captures(_read_captures(spark, root), count)
    return latest_captures.select("ingestion_id", INGESTION_TS, *field_cols)


def station_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Flatten each capture's station array into one typed row per element."""
    return _read_listings(spark, root).drop("delivery_id")


def station_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Return the station attributes of each listing that has a station id."""
    return listings.drop_null_station_ids(_read_listings(spark, root)).select(
        *_LISTING, *listings.STATION_COLUMNS
    )


def decimal_comma_columns(spark: SparkSession, root: str) -> DataFrame:
    """Return each listing's coordinates and prices as both raw strings and parsed numbers."""
    column_pairs = (
        (
            F.col(name).alias(f"{name}_text"),
            parse_decimal_comma(name, data_type).alias(name),
        )
        for name, data_type in listings.get_decimal_types().items()
    )
    raw_listings = listings.extract_raw_listings(
        _read_captures_for_parsing(spark, root)
    )
    return raw_listings.select(
        *_LISTING, *(column for pair in column_pairs for column in pair)
    )


def price_unpivot(spark: SparkSession, root: str) -> DataFrame:
    """Unpivot prices to one row per listing and product, including null prices."""
    prices = listings.unpivot_prices(_read_listings(spark, root))
    return prices.select(*_LISTING, "ideess", "product", PRICE)


def price_valid(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per listing and product that has both a station id and a parseable price."""
    prices = listings.extract_valid_prices(_read_listings(spark, root))
    return prices.select(*_LISTING, "ideess", "product", PRICE)


def station_versions(spark: SparkSession, root: str) -> DataFrame:
    """Return every distinct version of each station's attributes."""
    return listings.get_station_versions(_read_listings(spark, root))


def station_attribute_history(spark: SparkSession, root: str) -> DataFrame:
    """Return each station's brand, address and location history as validity intervals."""
    return listings.build_attribute_history(_read_listings(spark, root))


def feed_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile all station fields to detect schema drift, since a misspelt key loads as null."""
    return listings.profile_fields(_read_captures_for_parsing(spark, root))


def _read_validated_documents(spark: SparkSession, root: str) -> DataFrame:
    return captures.validate_documents(
        Warehouse(spark, root).read_for_parsing(FEED_DOCUMENTS)
    )


def _read_captures(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).read(RAW_CAPTURES)


def _read_captures_for_parsing(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).read_for_parsing(RAW_CAPTURES)


def _read_listings(spark: SparkSession, root: str) -> DataFrame:
    return listings.flatten(_read_captures_for_parsing(spark, root))
