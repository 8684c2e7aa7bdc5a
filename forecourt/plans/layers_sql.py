"""DuckDB SQL equivalents of the layer lookups and counts."""

from forecourt.plans.shared_sql import KEYED_FACTS_CTE, STATION_KEY

ROWS_PER_PRODUCT = """
SELECT product, count(*) AS num_registros FROM silver_prices GROUP BY ALL ORDER BY ALL
"""

SILVER_COVERAGE = """
SELECT count(*) AS total, count(DISTINCT ingestion_ts) AS snapshots,
       count(DISTINCT ideess) AS estaciones
FROM silver_prices
"""

CAPTURE_TIMES = "SELECT DISTINCT ingestion_ts FROM silver_prices"

SNAPSHOT_COUNT = f"SELECT count(*) AS snapshots FROM ({CAPTURE_TIMES})"

CALENDAR_ATTRIBUTES = f"""
SELECT ingestion_ts, clock::DATE AS fecha, strftime(clock, '%H:%M:%S.%f') AS hora,
       day(clock)::INT AS dia, month(clock)::INT AS mes, year(clock)::INT AS ano
FROM (SELECT *, ingestion_ts AT TIME ZONE 'Europe/Madrid' AS clock FROM ({CAPTURE_TIMES}))
"""

SURROGATE_KEYS = f"""
SELECT *, {STATION_KEY} AS station_key, epoch_us(ingestion_ts) AS datetime_key FROM silver_prices
"""

FACT_KEY_LOOKUP = f"WITH {KEYED_FACTS_CTE} SELECT * FROM keyed_facts"

GOLD_TABLE_COUNTS = """
SELECT 'gold_stations' AS table_name, count(*) AS row_count FROM gold_stations
UNION ALL SELECT 'gold_products', count(*) FROM gold_products
UNION ALL SELECT 'gold_datetimes', count(*) FROM gold_datetimes
UNION ALL SELECT 'gold_facts', count(*) FROM gold_facts
"""

LAYER_COUNTS = """
SELECT (SELECT count(*) FROM raw_captures) AS raw_count,
       (SELECT count(*) FROM silver_prices) AS silver_count,
       (SELECT count(*) FROM gold_facts) AS gold_count
"""

LAYER_FRESHNESS = """
SELECT 'RAW' AS layer, count(*) AS row_count, max(ingestion_ts) AS last_ingestion FROM raw_captures
UNION ALL SELECT 'SILVER', count(*), max(ingestion_ts) FROM silver_prices
UNION ALL SELECT 'GOLD', count(*), max(ingestion_ts) FROM gold_facts
"""

ETL_LOG_HISTORY = """
WITH added AS (
    SELECT log_id, raw_count - lag(raw_count) OVER runs AS raw_added,
           silver_count - lag(silver_count) OVER runs AS silver_added,
           gold_count - lag(gold_count) OVER runs AS gold_added
    FROM etl_log WHERE status = 'SUCCESS' WINDOW runs AS (ORDER BY log_id)
)
SELECT * FROM etl_log LEFT JOIN added USING (log_id)
ORDER BY ingestion_ts DESC NULLS FIRST, log_id DESC
"""

RECENT_TASK_RUNS = """
SELECT * FROM task_runs WHERE name = 'TASK_REFRESH_FUEL_DATA'
ORDER BY scheduled_time DESC, state, query_start_time, completed_time, error_message LIMIT 5
"""
