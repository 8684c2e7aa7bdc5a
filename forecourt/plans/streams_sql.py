"""DuckDB SQL queries for the final output tables of the streaming jobs."""

from forecourt.plans.shared_sql import (
    DIRECTION,
    DOCUMENTS_CTES,
    CAPTURE_LISTINGS_CTES,
    PROVINCE_RANKING,
    SLOT_START,
    UNIQUE_SILVER_STATIONS_CTE,
)

STREAM_CAPTURE_INGEST = f"""
WITH {DOCUMENTS_CTES}
SELECT ingestion_id, delivery_id, ingestion_ts, record_count, source_url
FROM first_valid ANTI JOIN raw_captures USING (ingestion_id)
"""

SCHEDULED_REFRESH_STREAM = f"""
WITH {DOCUMENTS_CTES},
captures AS (SELECT delivery_id, ingestion_ts, payload FROM first_valid),
{CAPTURE_LISTINGS_CTES}
SELECT ideess, product, ingestion_ts, first(price_eur_l ORDER BY delivery_id, pos) AS price_eur_l
FROM valid_quotes GROUP BY ALL
"""

STREAM_CURRENT_PRICES = """
SELECT ideess, product, ingestion_ts, price_eur_l FROM silver_prices WHERE price_eur_l IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ideess, product ORDER BY ingestion_ts DESC, price_eur_l) = 1
"""

STREAM_PRICE_CHANGES = f"""
WITH observations AS (
    SELECT ideess, product, ingestion_ts, min(price_eur_l) AS price_eur_l
    FROM silver_prices WHERE price_eur_l IS NOT NULL GROUP BY ALL
),
steps AS (
    SELECT ideess, product, ingestion_ts, lag(price_eur_l) OVER series AS previous_price,
           price_eur_l, price_eur_l - previous_price AS delta
    FROM observations WINDOW series AS (PARTITION BY ideess, product ORDER BY ingestion_ts)
)
SELECT *, {DIRECTION} AS direction FROM steps WHERE delta <> 0
"""

STREAM_PRICE_WINDOWS = f"""
SELECT product, {SLOT_START} AS slot_start, count(*) AS observations,
       avg(price_eur_l) AS avg_price, min(price_eur_l) AS min_price, max(price_eur_l) AS max_price
FROM (SELECT DISTINCT * FROM silver_prices WHERE price_eur_l IS NOT NULL)
GROUP BY ALL
"""

STREAM_PROVINCE_RANKING = f"""
WITH {UNIQUE_SILVER_STATIONS_CTE},
current AS (SELECT * FROM ({STREAM_CURRENT_PRICES}) JOIN unique_silver_stations USING (ideess))
{PROVINCE_RANKING}
"""
