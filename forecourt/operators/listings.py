"""Parses captures into listings (one typed row per station list element) and reshapes them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.columns import (
    COORDINATE_TYPE,
    PRICE,
    PRICE_TYPE,
    STATION_ATTRIBUTES,
    INGESTION_TS,
)
from forecourt.feed import FUEL_FEED, Feed
from forecourt.functions.documents import extract_json_text, string_struct_type
from forecourt.functions.prices import parse_decimal_comma
from forecourt.operators.dedupe import first_per_key, drop_null_prices
from forecourt.operators.timeline import ChunkedTimeline

STATION_COLUMNS = ["ideess", *STATION_ATTRIBUTES]
PRICE_KEY = [INGESTION_TS, "ideess", "product"]

# Breaks ties between listings with the same station and capture time.
_TIEBREAK_COLUMNS = ["ingestion_id", "pos", *STATION_ATTRIBUTES]


def extract_raw_listings(captures: DataFrame, feed: Feed = FUEL_FEED) -> DataFrame:
    """Explode station lists into rows of capture metadata, ``pos`` and loaded fields as strings.

    Each payload is parsed once and then dropped. Elements that are not objects yield null fields.
    """
    element_type = string_struct_type(feed.fields.values())
    elements = extract_json_text(
        F.col("payload"), [feed.list_key], f"array<{element_type}>"
    )
    capture_cols = [
        name
        for name in ("delivery_id", "ingestion_id", INGESTION_TS)
        if name in captures.columns
    ]
    return captures.select(
        *capture_cols, F.posexplode(elements).alias("pos", "element")
    ).select(
        *capture_cols,
        "pos",
        *(F.col("element")[key].alias(name) for name, key in feed.fields.items()),
    )


def flatten(captures: DataFrame, feed: Feed = FUEL_FEED) -> DataFrame:
    """Return one typed row per listing, with text trimmed, numbers parsed and the id unchanged."""
    return extract_raw_listings(captures, feed).withColumns(
        {
            **{name: F.trim(name) for name in feed.text_fields},
            **{
                name: parse_decimal_comma(name, dtype)
                for name, dtype in get_decimal_types(feed).items()
            },
        }
    )


def get_decimal_types(feed: Feed = FUEL_FEED) -> dict[str, str]:
    """Return the decimal type of each listing column that the feed formats with a decimal comma."""
    price_types = {product.column: PRICE_TYPE for product in feed.products}
    return {**dict.fromkeys(feed.coordinate_fields, COORDINATE_TYPE), **price_types}


def drop_null_station_ids(listings: DataFrame) -> DataFrame:
    """Drop listings with a null station id. An empty string is a valid id."""
    return listings.filter(F.isnotnull("ideess"))


def unpivot_prices(
    listings: DataFrame, feed: Feed = FUEL_FEED, value_col: str = PRICE
) -> DataFrame:
    """Unpivot to one row per listing and product, with the price in ``value_col`` even if null."""
    product_by_column = {product.column: product.name for product in feed.products}
    id_cols = [column for column in listings.columns if column not in product_by_column]
    values = [
        F.col(column).alias(product) for column, product in product_by_column.items()
    ]
    return listings.unpivot(id_cols, values, "product", value_col)


def extract_valid_prices(listings: DataFrame, feed: Feed = FUEL_FEED) -> DataFrame:
    """Return one row per successfully parsed price from listings that have a station id."""
    return drop_null_prices(unpivot_prices(drop_null_station_ids(listings), feed))


def first_prices(
    listings: DataFrame, feed: Feed = FUEL_FEED, order_col: str = "ingestion_id"
) -> DataFrame:
    """Keep the first valid price per time, station and product, by ``order_col`` then position."""
    valid_prices = extract_valid_prices(listings, feed)
    return first_per_key(valid_prices, PRICE_KEY, [order_col, "pos", PRICE]).select(
        *PRICE_KEY, PRICE
    )


def first_stations(listings: DataFrame) -> DataFrame:
    """Return each station's attributes from its earliest listing."""
    return _deduplicate_stations(listings, F.unix_micros(INGESTION_TS))


def get_latest_stations(listings: DataFrame) -> DataFrame:
    """Return each station's attributes from its latest listing."""
    return _deduplicate_stations(listings, -F.unix_micros(INGESTION_TS))


def rejected_prices(captures: DataFrame, feed: Feed = FUEL_FEED) -> DataFrame:
    """Return the non-blank prices that cannot be loaded, each with a rejection ``reason``."""
    raw_prices = unpivot_prices(
        extract_raw_listings(captures, feed), feed, "price_text"
    )
    is_unparseable = parse_decimal_comma("price_text", PRICE_TYPE).isNull()
    reason = F.when(F.isnull("ideess"), "no_station_id").when(
        is_unparseable, "bad_number"
    )
    return (
        raw_prices.filter(F.trim("price_text") != "")
        .select("ingestion_id", INGESTION_TS, "pos", "ideess", "product", "price_text")
        .withColumn("reason", reason)
        .filter(F.isnotnull("reason"))
    )


def get_station_versions(listings: DataFrame) -> DataFrame:
    """Return each distinct station version with its listing count and first and last seen times."""
    return (
        drop_null_station_ids(listings)
        .groupBy(*STATION_COLUMNS)
        .agg(F.count("*").alias("listings"), *_first_last_seen_aggs())
    )


def build_attribute_history(listings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of station attributes; current rows have a null ``valid_to``."""
    snapshots = first_per_key(
        drop_null_station_ids(listings), ["ideess", INGESTION_TS], _TIEBREAK_COLUMNS
    ).select("ideess", INGESTION_TS, F.struct(*STATION_ATTRIBUTES).alias("description"))
    # Chunk every station, since detecting hot keys first would require parsing the payloads again.
    timeline = ChunkedTimeline(["ideess"])
    has_changed = ~F.col("description").eqNullSafe(F.col("before"))
    changes = timeline.look_back(snapshots, {"before": "description"}, keep=has_changed)
    return timeline.look_ahead(changes, {"valid_to": INGESTION_TS}).select(
        "ideess", "description.*", F.col(INGESTION_TS).alias("valid_from"), "valid_to"
    )


def profile_fields(captures: DataFrame, feed: Feed = FUEL_FEED) -> DataFrame:
    """Profile each JSON field in the listings: occurrences, blanks and whether it is loaded."""
    elements = extract_json_text(
        F.col("payload"), [feed.list_key], "array<map<string, string>>"
    )
    return (
        captures.select(INGESTION_TS, F.explode(elements).alias("element"))
        .select(INGESTION_TS, F.explode("element").alias("field_name", "text"))
        .groupBy("field_name")
        .agg(
            F.count("*").alias("elements"),
            F.count_if(F.isnull("text") | (F.trim("text") == "")).alias("blanks"),
            *_first_last_seen_aggs(),
        )
        .withColumn("is_loaded", F.col("field_name").isin(*feed.fields.values()))
    )


def _deduplicate_stations(listings: DataFrame, sort_key: Column) -> DataFrame:
    candidates = drop_null_station_ids(listings).withColumn("age", sort_key)
    return first_per_key(candidates, ["ideess"], ["age", *_TIEBREAK_COLUMNS]).select(
        *STATION_COLUMNS
    )


def _first_last_seen_aggs() -> list[Column]:
    return [
        F.min(INGESTION_TS).alias("first_seen"),
        F.max(INGESTION_TS).alias("last_seen"),
    ]
