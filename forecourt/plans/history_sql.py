"""DuckDB reference SQL for the exact (non-approximate) price history queries."""

from forecourt.plans.shared_sql import (
    CURRENT_PRICES_CTES,
    DIRECTION,
    EXACT_MEAN,
    SLOT_START,
    PRICE_STEPS_CTES,
    UTC_DATE,
)

_MIN_MAX_AGGS = "min(price_eur_l) AS min_price, max(price_eur_l) AS max_price"
_ID_WINDOW = "(PARTITION BY ideess, product ORDER BY ingestion_ts)"
_KEY_WINDOW = "(PARTITION BY station_key, product ORDER BY ingestion_ts)"

PRICE_TREND = f"""
WITH {PRICE_STEPS_CTES}
SELECT product, ingestion_ts, count(*) AS stations, avg(price_eur_l) AS avg_price, {_MIN_MAX_AGGS}
FROM observations GROUP BY ALL
"""

REPORT_EVOLUTION_PAGE = f"""
WITH {CURRENT_PRICES_CTES},
closes AS (
    SELECT station_key, product, provincia, {SLOT_START} AS slot_start,
           arg_max(price_eur_l, ingestion_ts) AS price_eur_l
    FROM described GROUP BY ALL
),
slots AS (
    SELECT product, provincia, slot_start, count(*) AS stations, avg(price_eur_l) AS avg_price,
           {_MIN_MAX_AGGS}, ({EXACT_MEAN} - lag({EXACT_MEAN}) OVER line) / 1e18 AS delta
    FROM closes GROUP BY product, provincia, slot_start
    WINDOW line AS (PARTITION BY product, provincia ORDER BY slot_start)
)
SELECT *, {DIRECTION} AS direction FROM slots
"""

PRICE_VARIATION = f"""
WITH {PRICE_STEPS_CTES}
SELECT * EXCLUDE (previous_ts), {DIRECTION} AS direction FROM steps
"""

PRICE_CHANGE_EVENTS = f"""
WITH {PRICE_STEPS_CTES}
SELECT ideess, product, ingestion_ts, previous_price, price_eur_l, delta,
       lag(ingestion_ts) OVER {_ID_WINDOW} AS previous_since
FROM steps WHERE delta IS DISTINCT FROM 0
QUALIFY previous_since IS NOT NULL
"""

PRICE_RUNS = f"""
WITH {PRICE_STEPS_CTES},
numbered AS (
    SELECT *, {DIRECTION} AS direction,
           row_number() OVER {_ID_WINDOW}
           - row_number() OVER (PARTITION BY ideess, product, sign(delta) ORDER BY ingestion_ts)
           AS run
    FROM steps WHERE delta IS NOT NULL
)
SELECT ideess, product, min(previous_ts) AS start_ts, max(ingestion_ts) AS end_ts, direction,
       count(*) AS steps, sum(delta)::DECIMAL(11, 3) AS net_change
FROM numbered GROUP BY ideess, product, direction, run
"""

RECENT_PRICE_SUMMARY = f"""
WITH {PRICE_STEPS_CTES}
SELECT ideess, product, count(*) AS observations, arg_min(price_eur_l, ingestion_ts) AS first_price,
       arg_max(price_eur_l, ingestion_ts) AS last_price, {_MIN_MAX_AGGS},
       last_price - first_price AS net_change
FROM observations
WHERE ingestion_ts >= (SELECT max(ingestion_ts) - INTERVAL 168 HOUR FROM observations)
GROUP BY ideess, product
"""

DAILY_PRICE_STATES = f"""
WITH {PRICE_STEPS_CTES},
days AS (
    SELECT ideess, product, {UTC_DATE} AS fecha, count(*) AS seen, {_MIN_MAX_AGGS},
           arg_min(price_eur_l, ingestion_ts) AS open_price,
           arg_max(price_eur_l, ingestion_ts) AS close_price
    FROM observations GROUP BY ALL
),
calendar AS (
    SELECT ideess, product,
           unnest(generate_series(min(fecha), max(fecha), INTERVAL 1 DAY))::DATE AS fecha
    FROM days GROUP BY ideess, product
)
SELECT ideess, product, calendar.fecha, if(days.fecha = calendar.fecha, seen, 0) AS observations,
       if(days.fecha = calendar.fecha, open_price, close_price) AS open_price,
       if(days.fecha = calendar.fecha, min_price, close_price) AS min_price,
       if(days.fecha = calendar.fecha, max_price, close_price) AS max_price, close_price
FROM calendar ASOF JOIN days USING (ideess, product, fecha)
"""

TIME_WEIGHTED_PRICES = f"""
WITH {PRICE_STEPS_CTES}
SELECT ideess, product, min(ingestion_ts) AS first_ts, max(ingestion_ts) AS last_ts,
       count(*) AS observations, sum(previous_price * stood) / sum(stood) AS weighted_price
FROM (SELECT *, (epoch_us(ingestion_ts) - epoch_us(previous_ts))::HUGEINT AS stood FROM steps)
GROUP BY ALL
"""

PRICE_TREND_SLOPES = f"""
WITH {PRICE_STEPS_CTES},
points AS (
    SELECT *, epoch_us(ingestion_ts) - epoch_us(min(ingestion_ts) OVER {_ID_WINDOW}) AS elapsed
    FROM observations
)
SELECT ideess, product, count(*) AS observations,
       if(count(*) > 1, regr_slope(price_eur_l, elapsed / 86400e6), NULL) AS slope_per_day,
       stddev_pop(price_eur_l) AS price_stddev
FROM points GROUP BY ideess, product
"""

PRICE_CHANGE_TIMING = f"""
WITH {PRICE_STEPS_CTES}
SELECT product, isodow(clock)::INT AS local_weekday, hour(clock)::INT AS local_hour,
       count(*) AS steps, count(*) FILTER (delta > 0) AS rises, count(*) FILTER (delta < 0) AS cuts,
       avg(abs(delta)) FILTER (delta <> 0) AS avg_abs_change
FROM (SELECT *, ingestion_ts AT TIME ZONE 'Europe/Madrid' AS clock FROM steps)
WHERE delta IS NOT NULL GROUP BY ALL
"""

CALENDAR_PRICE_ROLLUP = f"""
SELECT product,
       CASE grouping(ano, mes, dia)
            WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'total' END AS level,
       ano, mes, dia, count(*) AS observations, count(DISTINCT station_key) AS stations,
       avg(price_eur_l) AS avg_price, {_MIN_MAX_AGGS}
FROM (
    SELECT station_key, product_key, datetime_key, min(price_eur_l) AS price_eur_l
    FROM gold_facts WHERE price_eur_l IS NOT NULL GROUP BY ALL
)
JOIN gold_products USING (product_key)
JOIN gold_datetimes USING (datetime_key)
GROUP BY product, ROLLUP (ano, mes, dia)
"""

PROVINCE_RANK_HISTORY = f"""
WITH {CURRENT_PRICES_CTES},
closes AS (
    SELECT station_key, product, provincia, {UTC_DATE} AS fecha,
           arg_max(price_eur_l, ingestion_ts) AS price_eur_l
    FROM described GROUP BY ALL
),
ranked AS (
    SELECT product, fecha, provincia, count(*) AS stations, avg(price_eur_l) AS avg_price,
           rank() OVER (PARTITION BY product, fecha ORDER BY {EXACT_MEAN})::INT AS price_rank
    FROM closes GROUP BY product, fecha, provincia
)
SELECT today.*, today.price_rank - yesterday.price_rank AS rank_change
FROM ranked today LEFT JOIN ranked yesterday
  ON today.product = yesterday.product AND today.fecha = yesterday.fecha + 1
 AND today.provincia IS NOT DISTINCT FROM yesterday.provincia
"""

BRAND_REPRICING_PROFILE = f"""
WITH {CURRENT_PRICES_CTES},
steps AS (SELECT *, price_eur_l - lag(price_eur_l) OVER {_KEY_WINDOW} AS delta FROM described),
holds AS (
    SELECT station_key, product, ingestion_ts,
           (epoch_us(ingestion_ts) - epoch_us(lag(ingestion_ts) OVER {_KEY_WINDOW})) / 3600e6 AS held
    FROM steps WHERE delta <> 0
)
SELECT product, rotulo, count(DISTINCT station_key) AS stations,
       count(*) FILTER (delta > 0) AS rises, count(*) FILTER (delta < 0) AS cuts,
       avg(delta) FILTER (delta > 0) AS avg_rise, avg(-delta) FILTER (delta < 0) AS avg_cut,
       median(held) AS median_hold_hours
FROM steps LEFT JOIN holds USING (station_key, product, ingestion_ts)
GROUP BY ALL
"""

PETROL_DIESEL_SPREAD = f"""
WITH {CURRENT_PRICES_CTES},
pairs AS (
    SELECT p.provincia, {UTC_DATE} AS fecha, p.price_eur_l AS petrol, d.price_eur_l AS diesel
    FROM described p JOIN described d USING (station_key, ingestion_ts)
    WHERE p.product = 'Gasolina 95' AND d.product = 'Gasoleo A'
    QUALIFY row_number() OVER (PARTITION BY station_key, fecha ORDER BY ingestion_ts DESC) = 1
)
SELECT provincia, fecha, count(*) AS stations, avg(petrol) AS avg_petrol, avg(diesel) AS avg_diesel,
       min(petrol - diesel) AS min_spread, max(petrol - diesel) AS max_spread,
       count(*) FILTER (petrol < diesel) AS diesel_dearer
FROM pairs GROUP BY ALL
"""

RIVAL_PRICE_RESPONSE = f"""
WITH {CURRENT_PRICES_CTES},
changes AS (
    SELECT *, price_eur_l - lag(price_eur_l) OVER {_KEY_WINDOW} AS delta FROM described
    WHERE rotulo IS NOT NULL AND provincia IS NOT NULL AND municipio IS NOT NULL
    QUALIFY delta <> 0
),
moves AS (SELECT *, {DIRECTION} AS direction, epoch_us(ingestion_ts) AS micros FROM changes),
responses AS (
    SELECT product, own.rotulo, direction, count(*) FILTER (rival.micros <= own.micros) AS earlier,
           min(rival.micros - own.micros) FILTER (rival.micros > own.micros) / 3.6e9 AS hours
    FROM moves own LEFT JOIN (
        SELECT product AS fuel, direction AS way, provincia, municipio, rotulo, micros FROM moves
    ) rival
      ON product = fuel AND direction = way AND own.provincia = rival.provincia
     AND own.municipio = rival.municipio AND own.rotulo <> rival.rotulo
     AND abs(rival.micros - own.micros) <= 86400000000
    GROUP BY product, own.rotulo, direction, station_key, own.micros
)
SELECT product, rotulo, direction, count(*) AS changes, count(*) FILTER (earlier = 0) AS leads,
       count(hours) AS answered, avg(hours) AS avg_answer_hours
FROM responses GROUP BY ALL
"""
