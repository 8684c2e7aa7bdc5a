"""DuckDB SQL for the expected output of the batch jobs."""

from forecourt.plans.shared_sql import (
    ATTRIBUTE_COLUMNS,
    DOCUMENTS_CTES,
    KEYED_FACTS_CTE,
    LISTINGS_CTES,
    CAPTURE_LISTINGS_CTES,
    PROVINCE_RANKING,
    STATION_KEY,
    UNIQUE_SILVER_STATIONS_CTE,
    UTC_DATE,
)

_FIRST_LISTED_CTES = f"""
first_stations AS (
    SELECT ideess, {ATTRIBUTE_COLUMNS} FROM listings WHERE ideess IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ideess ORDER BY ingestion_ts, ingestion_id, pos, {ATTRIBUTE_COLUMNS}) = 1
),
first_prices AS (
    SELECT ingestion_ts, ideess, product, price_eur_l FROM valid_quotes
    QUALIFY row_number() OVER (
        PARTITION BY ingestion_ts, ideess, product ORDER BY ingestion_id, pos, price_eur_l) = 1
)
"""

# Upserts stations from the `source` CTE into the `target` CTE; both must have a station_key.
_MERGED_STATIONS_CTES = f"""
old AS (SELECT station_key, ideess, struct_pack({ATTRIBUTE_COLUMNS}) AS details FROM target),
new AS (SELECT station_key, ideess, struct_pack({ATTRIBUTE_COLUMNS}) AS details FROM source),
merged_stations AS (
    SELECT coalesce(old.station_key, new.station_key) AS station_key, ideess,
           unnest(coalesce(new.details, old.details)),
           CASE WHEN old.details IS NULL THEN 'inserted'
                WHEN new.details IS NULL OR new.details IS NOT DISTINCT FROM old.details THEN 'kept'
                ELSE 'updated' END AS action
    FROM old FULL JOIN new USING (ideess)
)
"""

_MERGED_GOLD_STATIONS_CTES = f"""
{UNIQUE_SILVER_STATIONS_CTE},
source AS (SELECT {STATION_KEY} AS station_key, * FROM unique_silver_stations),
target AS (SELECT * FROM gold_stations),
{_MERGED_STATIONS_CTES}
"""

# Upserts the `keyed_facts` CTE into the fact table.
_MERGED_FACTS_CTE = """
merged_facts AS (
    SELECT coalesce(f.station_key, k.station_key) AS station_key, product_key,
           coalesce(f.datetime_key, k.datetime_key) AS datetime_key, ideess, ingestion_ts,
           coalesce(k.price_eur_l, f.price_eur_l) AS price_eur_l,
           CASE WHEN f.station_key IS NULL THEN 'inserted'
                WHEN k.price_eur_l IS NULL OR k.price_eur_l = f.price_eur_l THEN 'kept'
                ELSE 'updated' END AS action
    FROM gold_facts f FULL JOIN keyed_facts k USING (ideess, product_key, ingestion_ts)
)
"""

# The facts after all GOLD merges. Expects SILVER data in the `all_prices` and `all_ids` CTEs.
_REFRESHED_FACTS_CTES = f"""
all_products AS (
    SELECT * FROM gold_products
    UNION ALL
    SELECT * FROM (VALUES (1, 'Gasoleo A'), (2, 'Gasolina 95'), (3, 'AdBlue')) feed(key, product)
    ANTI JOIN gold_products USING (product)
),
station_keys AS (
    SELECT ideess, coalesce(min(station_key), {STATION_KEY}) AS station_key
    FROM gold_stations FULL JOIN all_ids USING (ideess) GROUP BY ideess
),
keyed_facts AS (
    SELECT station_key, product_key, ideess, ingestion_ts, min(price_eur_l) AS price_eur_l,
           coalesce(min(datetime_key), epoch_us(ingestion_ts)) AS datetime_key
    FROM all_prices
    JOIN station_keys USING (ideess)
    JOIN all_products USING (product)
    LEFT JOIN gold_datetimes USING (ingestion_ts)
    WHERE price_eur_l IS NOT NULL
    GROUP BY station_key, product_key, ideess, ingestion_ts
),
{_MERGED_FACTS_CTE}
"""

_REFRESH_CTES = f"""
{LISTINGS_CTES}, {_FIRST_LISTED_CTES},
all_prices AS (
    SELECT * FROM silver_prices
    UNION ALL
    SELECT * FROM first_prices ANTI JOIN silver_prices USING (ingestion_ts, ideess, product)
),
all_ids AS (SELECT ideess FROM silver_stations UNION SELECT ideess FROM first_stations),
{_REFRESHED_FACTS_CTES}
"""

CAPTURE_INGEST = f"""
WITH {DOCUMENTS_CTES}
SELECT ingestion_id, ingestion_ts, record_count, source_url FROM raw_captures
UNION ALL
SELECT ingestion_id, ingestion_ts, record_count, source_url
FROM first_valid ANTI JOIN raw_captures USING (ingestion_id)
"""

INGESTION_STATUS_LOG = f"""
WITH {DOCUMENTS_CTES},
accepted AS (SELECT delivery_id FROM first_valid ANTI JOIN raw_captures USING (ingestion_id))
SELECT delivery_id, ingestion_id, ingestion_ts,
       CASE WHEN record_count IS NULL THEN 'ERROR'
            WHEN delivery_id IN (FROM accepted) THEN 'SUCCESS'
            ELSE 'DUPLICATE' END AS status,
       record_count,
       CASE WHEN parsed IS NULL THEN 'the body is not readable JSON'
            WHEN record_count IS NULL THEN 'the document has no ListaEESSPrecio array'
       END AS error_message
FROM documents
"""

SILVER_STATION_LOAD = f"""
WITH {LISTINGS_CTES}, {_FIRST_LISTED_CTES}
SELECT *, false AS is_new FROM silver_stations
UNION ALL
SELECT *, true FROM first_stations ANTI JOIN silver_stations USING (ideess)
"""

SILVER_STATION_UPDATE = f"""
WITH {LISTINGS_CTES},
source AS (
    SELECT NULL AS station_key, * FROM listings WHERE ideess IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ideess ORDER BY ingestion_ts DESC, ingestion_id, pos, {ATTRIBUTE_COLUMNS}) = 1
),
target AS (SELECT NULL AS station_key, * FROM silver_stations),
{_MERGED_STATIONS_CTES}
SELECT * EXCLUDE (station_key) FROM merged_stations
"""

SILVER_PRICE_LOAD = f"""
WITH {LISTINGS_CTES}, {_FIRST_LISTED_CTES}
SELECT * FROM first_prices ANTI JOIN silver_prices USING (ingestion_ts, ideess, product)
"""

REJECTED_PRICES = f"""
WITH {LISTINGS_CTES}
SELECT ingestion_id, ingestion_ts, pos, ideess, product, price_text,
       if(ideess IS NULL, 'no_station_id', 'bad_number') AS reason
FROM quotes
WHERE trim(price_text, ' ') <> '' AND (ideess IS NULL OR price_eur_l IS NULL)
"""

GOLD_STATION_MERGE = f"WITH {_MERGED_GOLD_STATIONS_CTES} SELECT * FROM merged_stations"

GOLD_DATETIME_MERGE = f"""
SELECT *, false AS is_new FROM gold_datetimes
UNION ALL
SELECT DISTINCT epoch_us(ingestion_ts), ingestion_ts, {UTC_DATE} AS fecha,
       strftime(ingestion_ts AT TIME ZONE 'UTC', '%H:%M:%S.%f'),
       day(fecha)::INT, month(fecha)::INT, year(fecha)::INT, true
FROM silver_prices ANTI JOIN gold_datetimes USING (ingestion_ts)
"""

GOLD_FACT_MERGE = (
    f"WITH {KEYED_FACTS_CTE}, {_MERGED_FACTS_CTE} SELECT * FROM merged_facts"
)

GOLD_REFRESH = f"""
WITH {_MERGED_GOLD_STATIONS_CTES},
all_prices AS (SELECT * FROM silver_prices),
all_ids AS (SELECT DISTINCT ideess FROM silver_stations),
{_REFRESHED_FACTS_CTES},
new_times AS (
    SELECT DISTINCT ingestion_ts FROM silver_prices ANTI JOIN gold_datetimes USING (ingestion_ts)
)
SELECT 'gold_stations' AS table_name, count(*) FILTER (action = 'inserted') AS inserted,
       count(*) FILTER (action = 'updated') AS changed, count(*) AS row_count
FROM merged_stations
UNION ALL
SELECT 'gold_products', count(*) - (SELECT count(*) FROM gold_products), 0, count(*)
FROM all_products
UNION ALL
SELECT 'gold_datetimes', count(*), 0, count(*) + (SELECT count(*) FROM gold_datetimes)
FROM new_times
UNION ALL
SELECT 'gold_facts', count(*) FILTER (action = 'inserted'), count(*) FILTER (action = 'updated'),
       count(*)
FROM merged_facts
"""

WAREHOUSE_REFRESH = f"WITH {_REFRESH_CTES} SELECT * EXCLUDE (action) FROM merged_facts"

INCREMENTAL_REFRESH = f"""
WITH earlier_facts AS ({WAREHOUSE_REFRESH}),
earlier_prices AS (WITH {_REFRESH_CTES} SELECT * FROM all_prices)
SELECT * FROM (
    WITH {DOCUMENTS_CTES},
    captures AS (
        SELECT ingestion_id, ingestion_ts, payload FROM raw_captures
        UNION ALL
        SELECT ingestion_id, ingestion_ts, payload
        FROM first_valid ANTI JOIN raw_captures USING (ingestion_id)
    ),
    {CAPTURE_LISTINGS_CTES}, {_FIRST_LISTED_CTES},
    all_prices AS (
        SELECT * FROM earlier_prices
        UNION ALL
        SELECT * FROM first_prices ANTI JOIN earlier_prices USING (ingestion_ts, ideess, product)
    ),
    all_ids AS (SELECT ideess FROM silver_stations UNION SELECT ideess FROM first_stations),
    {_REFRESHED_FACTS_CTES}
    SELECT merged_facts.* EXCLUDE (action), known IS NULL AS is_new
    FROM merged_facts LEFT JOIN (
        SELECT DISTINCT ideess, product_key, ingestion_ts, true AS known FROM earlier_facts
    ) USING (ideess, product_key, ingestion_ts)
)
"""

SCHEDULED_TASK_HISTORY = """
WITH last AS (
    SELECT coalesce(max(scheduled_time), '2025-01-01 00:00:00+00') AS due
    FROM task_runs WHERE name = 'TASK_REFRESH_FUEL_DATA'
),
rehearsed AS (
    SELECT unnest([due + INTERVAL 3 HOUR, due + INTERVAL 6 HOUR]) AS due,
           unnest(['FAILED', 'SUCCEEDED']) AS state,
           unnest(['PermissionError: gold_stations is locked against writes', NULL]) AS message
    FROM last
),
runs AS (
    SELECT *, false AS is_new FROM task_runs
    UNION ALL
    SELECT 'TASK_REFRESH_FUEL_DATA', state, due, due + INTERVAL 2 MINUTE, due + INTERVAL 7 MINUTE,
           message, true
    FROM rehearsed
)
SELECT * EXCLUDE (is_new),
       (epoch_us(query_start_time) - epoch_us(scheduled_time)) / 1e6 AS delay_seconds, is_new
FROM runs
"""

STAR_REPAIR = """
WITH checked AS (
    SELECT *, CASE WHEN station_key NOT IN (SELECT station_key FROM gold_stations) THEN 'no_station'
                   WHEN product_key NOT IN (SELECT product_key FROM gold_products) THEN 'no_product'
                   WHEN datetime_key NOT IN (SELECT datetime_key FROM gold_datetimes)
                   THEN 'no_datetime'
                   WHEN price_eur_l IS NULL THEN 'no_price' END AS fault
    FROM gold_facts
)
SELECT * EXCLUDE (fault),
       coalesce(fault, if(row_number() OVER rivals = 1, 'kept', 'duplicate')) AS outcome
FROM checked
WINDOW rivals AS (
    PARTITION BY ideess, product_key, ingestion_ts, fault
    ORDER BY price_eur_l, station_key, datetime_key)
"""

WAREHOUSE_INITIAL_LOAD = f"""
WITH {LISTINGS_CTES}, {_FIRST_LISTED_CTES}
SELECT ideess, product, ingestion_ts, {STATION_KEY} AS station_key,
       list_position(['Gasoleo A', 'Gasolina 95', 'AdBlue'], product)::BIGINT AS product_key,
       epoch_us(ingestion_ts) AS datetime_key, rotulo, municipio, provincia, {UTC_DATE} AS fecha,
       price_eur_l
FROM first_prices JOIN first_stations USING (ideess)
"""

REFRESH_RUN_LOG = f"""
WITH {_REFRESH_CTES}
SELECT (SELECT coalesce(max(log_id), 0) + 1 FROM etl_log) AS log_id,
       max(ingestion_ts) AS ingestion_ts, count(*) AS raw_count,
       (SELECT count(*) FROM all_prices) AS silver_count,
       (SELECT count(*) FROM merged_facts) AS gold_count,
       'SUCCESS' AS status, 'Actualización SILVER y GOLD completada' AS message
FROM raw_captures
"""

FEED_TO_PROVINCE_RANKING = f"""
WITH {DOCUMENTS_CTES},
captures AS (SELECT ingestion_id, ingestion_ts, payload FROM first_valid),
{CAPTURE_LISTINGS_CTES}, {_FIRST_LISTED_CTES},
current AS (
    SELECT * FROM first_prices JOIN first_stations USING (ideess)
    QUALIFY row_number() OVER (PARTITION BY ideess, product ORDER BY ingestion_ts DESC) = 1
)
{PROVINCE_RANKING}
"""

LAYER_ROUNDTRIP = "SELECT * FROM silver_prices"
