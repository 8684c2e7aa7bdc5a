"""DuckDB reference SQL for the exact (non-approximate) audit queries."""

from forecourt.plans.shared_sql import SLOT_START, PRICE_STEPS_CTES, UTC_DATE

# Table name -> (primary key columns, other non-nullable columns).
_CONSTRAINTS = {
    "silver_stations": (["ideess"], []),
    "silver_prices": (["ingestion_ts", "ideess", "product"], []),
    "gold_stations": (["station_key"], ["ideess"]),
    "gold_products": (["product_key"], ["product"]),
    "gold_datetimes": (["datetime_key"], ["ingestion_ts"]),
    "gold_facts": (
        ["ideess", "product_key", "ingestion_ts"],
        ["station_key", "datetime_key"],
    ),
}

FACT_GRAIN_DUPLICATES = """
SELECT ideess, product_key, ingestion_ts, count(*) AS num_registros
FROM gold_facts GROUP BY ALL HAVING num_registros > 1
"""

KEY_CONSTRAINT_AUDIT = " UNION ALL ".join(
    [f"""
        SELECT '{table}' AS table_name, 'primary_key' AS rule,
               count(*) - count(DISTINCT row({", ".join(key_cols)})) AS violations
        FROM {table}
        """ for table, (key_cols, _) in _CONSTRAINTS.items()]
    + [
        f"SELECT '{table}', 'not_null:{column}', count(*) - count({column}) FROM {table}"
        for table, (key_cols, required_cols) in _CONSTRAINTS.items()
        for column in key_cols + required_cols
    ]
)

FOREIGN_KEY_ORPHANS = """
SELECT 'station_key' AS foreign_key, count(*) AS orphans,
       count(DISTINCT station_key) AS missing_keys
FROM gold_facts ANTI JOIN gold_stations USING (station_key)
UNION ALL
SELECT 'product_key', count(*), count(DISTINCT product_key)
FROM gold_facts ANTI JOIN gold_products USING (product_key)
UNION ALL
SELECT 'datetime_key', count(*), count(DISTINCT datetime_key)
FROM gold_facts ANTI JOIN gold_datetimes USING (datetime_key)
"""

SILVER_GOLD_RECONCILIATION = f"""
WITH {PRICE_STEPS_CTES},
silver AS (
    SELECT ideess, product, ingestion_ts, min(price_eur_l) AS silver_price
    FROM silver_prices WHERE price_eur_l IS NOT NULL GROUP BY ALL
)
SELECT {UTC_DATE} AS fecha, product,
       count(*) FILTER (silver_price = price_eur_l) AS matching,
       count(*) FILTER (silver_price <> price_eur_l) AS differing,
       count(*) FILTER (price_eur_l IS NULL) AS silver_only,
       count(*) FILTER (silver_price IS NULL) AS gold_only
FROM silver FULL JOIN observations USING (ideess, product, ingestion_ts)
GROUP BY ALL
"""

UNLOADED_CAPTURES = """
SELECT ingestion_ts, count(*) AS captures,
       sum(coalesce(record_count, 0))::BIGINT AS stations_listed,
       coalesce(ingestion_ts < (SELECT max(ingestion_ts) FROM silver_prices), false) AS is_late
FROM raw_captures ANTI JOIN silver_prices USING (ingestion_ts)
GROUP BY ingestion_ts
"""

CAPTURE_SCHEDULE_COVERAGE = f"""
WITH slotted AS (SELECT {SLOT_START} AS slot_start, * FROM raw_captures),
schedule AS (
    SELECT unnest(generate_series(min(slot_start), max(slot_start), INTERVAL 3 HOUR)) AS slot_start
    FROM slotted
)
SELECT slot_start, count(ingestion_ts) AS captures,
       sum(coalesce(record_count, 0))::BIGINT AS stations_listed,
       coalesce(max(record_count), 0) <= 0 AS is_missed
FROM schedule LEFT JOIN slotted USING (slot_start)
GROUP BY slot_start
"""

STATION_REPORTING_GAPS = """
WITH reports AS (
    SELECT DISTINCT ideess, ingestion_ts AS last_seen FROM gold_facts WHERE price_eur_l IS NOT NULL
),
silences AS (
    SELECT *, lead(last_seen) OVER (PARTITION BY ideess ORDER BY last_seen) AS next_seen,
           epoch_us(coalesce(next_seen, max(last_seen) OVER ())) - epoch_us(last_seen) AS micros
    FROM reports
)
SELECT ideess, last_seen, next_seen, micros / 3600e6 AS gap_hours
FROM silences WHERE micros > 86400000000
"""

PRICE_OUTLIERS = f"""
WITH {PRICE_STEPS_CTES},
fenced AS (
    SELECT *, quantile_disc(price_eur_l, 0.25) OVER day AS q1,
           quantile_disc(price_eur_l, 0.75) OVER day AS q3
    FROM observations WINDOW day AS (PARTITION BY product, {UTC_DATE})
)
SELECT *, if(price_eur_l < q1, 'low', 'high') AS side FROM fenced
WHERE price_eur_l NOT BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)
"""
