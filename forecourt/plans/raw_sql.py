"""DuckDB SQL queries over feed documents and raw captures."""

from forecourt.plans.shared_sql import ATTRIBUTE_COLUMNS, DOCUMENTS_CTES, LISTINGS_CTES

_LATEST_CAPTURES = """
SELECT *, try_cast(payload AS JSON) AS parsed FROM raw_captures
ORDER BY ingestion_ts DESC, ingestion_id, payload
"""

CAPTURE_VALIDATE = f"""
WITH {DOCUMENTS_CTES}
SELECT delivery_id, ingestion_id, ingestion_ts, record_count,
       CASE WHEN parsed IS NULL THEN 'the body is not readable JSON'
            WHEN record_count IS NULL THEN 'the document has no ListaEESSPrecio array'
       END AS error_message
FROM documents
"""

CAPTURE_ENVELOPE = f"""
WITH {DOCUMENTS_CTES}
SELECT ingestion_id, ingestion_ts, record_count, payload, source_url, delivery_id
FROM documents WHERE record_count IS NOT NULL
"""

CAPTURE_SPAN = """
SELECT count(*) AS num_capturas, min(ingestion_ts) AS primera_captura,
       max(ingestion_ts) AS ultima_captura
FROM raw_captures
"""

LATEST_CAPTURE = "SELECT max(ingestion_ts) AS ingestion_ts FROM raw_captures"

CAPTURE_COUNT_CHECK = """
SELECT ingestion_id, ingestion_ts, record_count,
       if(json_type(list) = 'ARRAY', json_array_length(list), NULL)::BIGINT AS json_record_count,
       source_url, record_count IS NOT DISTINCT FROM json_record_count AS counts_agree
FROM (SELECT *, try_cast(payload AS JSON) -> '$.ListaEESSPrecio' AS list FROM raw_captures)
ORDER BY ingestion_ts DESC
"""

PAYLOAD_FIELD_RECENT = f"""
SELECT ingestion_id, ingestion_ts, parsed ->> '$.Fecha' AS fecha_text,
       parsed ->> '$."Precio Gasóleo A"' AS precio_gasoleo_a
FROM ({_LATEST_CAPTURES} LIMIT 20)
"""

STATION_FLATTEN = f"""
WITH {LISTINGS_CTES}
SELECT ingestion_id, ingestion_ts, pos, ideess, {ATTRIBUTE_COLUMNS}, gasoleo_a, gasolina_95, adblue
FROM listings
"""

STATION_ATTRIBUTES = f"""
WITH {LISTINGS_CTES}
SELECT ingestion_id, ingestion_ts, pos, ideess, {ATTRIBUTE_COLUMNS} FROM listings WHERE ideess IS NOT NULL
"""

DECIMAL_COMMA_COLUMNS = f"""
WITH {LISTINGS_CTES}
SELECT ingestion_id, ingestion_ts, pos, lat_text, lat, lon_text, lon, gasoleo_a_text, gasoleo_a,
       gasolina_95_text, gasolina_95, adblue_text, adblue
FROM listings
"""

PRICE_UNPIVOT = f"""
WITH {LISTINGS_CTES}
SELECT ingestion_id, ingestion_ts, pos, ideess, product, price_eur_l FROM quotes
"""

PRICE_VALID = f"""
WITH {LISTINGS_CTES}
SELECT ingestion_id, ingestion_ts, pos, ideess, product, price_eur_l FROM valid_quotes
"""

STATION_VERSIONS = f"""
WITH {LISTINGS_CTES}
SELECT ideess, {ATTRIBUTE_COLUMNS}, count(*) AS listings, min(ingestion_ts) AS first_seen,
       max(ingestion_ts) AS last_seen
FROM listings WHERE ideess IS NOT NULL GROUP BY ALL
"""

STATION_ATTRIBUTE_HISTORY = f"""
WITH {LISTINGS_CTES},
moments AS (
    SELECT *, struct_pack({ATTRIBUTE_COLUMNS}) AS details FROM listings WHERE ideess IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ideess, ingestion_ts ORDER BY ingestion_id, pos, {ATTRIBUTE_COLUMNS}) = 1
),
starts AS (
    SELECT * FROM moments
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY ideess ORDER BY ingestion_ts)
)
SELECT ideess, {ATTRIBUTE_COLUMNS}, ingestion_ts AS valid_from,
       lead(ingestion_ts) OVER (PARTITION BY ideess ORDER BY ingestion_ts) AS valid_to
FROM starts
"""

FEED_FIELD_PROFILE = f"""
WITH {LISTINGS_CTES},
fields AS (
    SELECT ingestion_ts, unnest(json_keys(element)) AS field_name, unnest(element ->> '$.*') AS text
    FROM elements WHERE json_type(element) = 'OBJECT'
)
SELECT field_name, count(*) AS elements,
       count(*) FILTER (coalesce(trim(text, ' '), '') = '') AS blanks,
       min(ingestion_ts) AS first_seen, max(ingestion_ts) AS last_seen,
       field_name IN ('IDEESS', 'Rótulo', 'Dirección', 'Municipio', 'Provincia', 'CCAA', 'Latitud',
                      'Longitud (WGS84)', 'Precio Gasoleo A', 'Precio Gasolina 95 E5',
                      'Precio AdBlue') AS is_loaded
FROM fields GROUP BY field_name
"""
