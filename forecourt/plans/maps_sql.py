"""DuckDB SQL equivalents of the map queries, using brute-force distance checks."""

from forecourt.plans.shared_sql import CURRENT_PRICES_CTES

# Great-circle distance in kilometres between rows a and b.
_HAVERSINE_KM = """
    2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians(a.lat - b.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lon - b.lon) / 2), 2))))
"""

REPORT_MAP_PAGE = f"""
WITH {CURRENT_PRICES_CTES},
ranged AS (
    SELECT *, price_eur_l - min(price_eur_l) OVER fuel AS above,
           max(price_eur_l) OVER fuel - min(price_eur_l) OVER fuel AS width
    FROM located WINDOW fuel AS (PARTITION BY product)
)
SELECT station_key, product, ideess, rotulo, municipio, provincia, lat, lon, ingestion_ts,
       price_eur_l, above / nullif(width, 0) AS range_position,
       CASE WHEN width = 0 THEN 'middle' WHEN 3 * above < width THEN 'cheap'
            WHEN 3 * above < 2 * width THEN 'middle' ELSE 'expensive' END AS band
FROM ranged
"""

EXTREME_STATIONS = f"WITH {CURRENT_PRICES_CTES}" + "UNION ALL".join(f"""
    SELECT product, '{side}' AS side,
           row_number() OVER (
               PARTITION BY product ORDER BY price_eur_l {order}, ideess, station_key
           )::INT AS place,
           ideess, rotulo, direccion, municipio, provincia, lat, lon, ingestion_ts, price_eur_l
    FROM current QUALIFY place <= 10
    """ for side, order in (("cheapest", "ASC"), ("dearest", "DESC")))

MAP_GRID_CELLS = f"""
WITH {CURRENT_PRICES_CTES}
SELECT product, cells_per_degree, floor(lat * cells_per_degree)::INT AS cell_y,
       floor(lon * cells_per_degree)::INT AS cell_x, count(*) AS stations,
       avg(price_eur_l) AS avg_price, min(price_eur_l) AS min_price, max(price_eur_l) AS max_price,
       first(ideess ORDER BY price_eur_l, ideess) AS cheapest_ideess
FROM (SELECT *, unnest([1, 10, 100]) AS cells_per_degree FROM located)
GROUP BY ALL
"""

CHEAPEST_NEARBY_STATION = f"""
WITH {CURRENT_PRICES_CTES},
nearby AS (
    SELECT a.station_key, product, count(*) AS found, min(b.price_eur_l) AS best_price,
           first(b.station_key ORDER BY b.price_eur_l, b.station_key) AS best_station_key
    FROM located a JOIN located b USING (product)
    WHERE a.station_key <> b.station_key AND {_HAVERSINE_KM} <= 5
    GROUP BY ALL
)
SELECT station_key, product, price_eur_l, coalesce(found, 0) AS neighbours, best_station_key,
       best_price, price_eur_l - best_price AS saving
FROM located LEFT JOIN nearby USING (station_key, product)
"""

LOCAL_MARKET_AREAS = f"""
WITH RECURSIVE {CURRENT_PRICES_CTES},
diesel AS (SELECT * FROM located WHERE product = 'Gasoleo A'),
links AS (
    SELECT a.station_key, b.station_key AS other FROM diesel a JOIN diesel b ON {_HAVERSINE_KM} <= 2
),
reached AS (
    SELECT * FROM links
    UNION
    SELECT reached.station_key, links.other
    FROM reached JOIN links ON reached.other = links.station_key
),
markets AS (SELECT station_key, min(other) AS market_key FROM reached GROUP BY ALL)
SELECT station_key, price_eur_l, market_key, count(*) OVER market AS market_stations,
       min(price_eur_l) OVER market AS market_min_price,
       avg(price_eur_l) OVER market AS market_avg_price
FROM diesel JOIN markets USING (station_key)
WINDOW market AS (PARTITION BY market_key)
"""
