"""DuckDB reference SQL for the example queries."""

from forecourt.plans.reports_sql import STAR_VIEW
from forecourt.plans.shared_sql import (
    CURRENT_PRICES_CTES,
    DIRECTION,
    EXACT_MEAN,
    PRICE_STEPS_CTES,
)

_MEAN_AGGS = "count(*) AS stations, avg(price_eur_l) AS avg_price"
_KEY_WINDOW = "(PARTITION BY station_key, product ORDER BY ingestion_ts)"

STATION_PRICE_HISTORY = (
    "FROM silver_prices WHERE ideess = '514' ORDER BY product, ingestion_ts"
)

STATIONS_IN_MUNICIPALITY = "FROM silver_stations WHERE municipio = 'Outes'"

REPORT_SLICE = f"""
SELECT ideess, product, ingestion_ts, fecha, price_eur_l, rotulo, municipio, provincia
FROM ({STAR_VIEW})
WHERE product IN ('Gasoleo A', 'Gasolina 95') AND provincia = 'VALDRAMIRA'
  AND rotulo IN ('ZURVANA', 'OLMEXIA')
  AND ingestion_ts >= '2025-01-06 00:00:00+00' AND ingestion_ts < '2025-01-27 00:00:00+00'
"""

PRICES_AS_OF = f"""
WITH {PRICE_STEPS_CTES}
SELECT * FROM observations WHERE ingestion_ts <= '2025-01-15 12:00:00+00'
QUALIFY row_number() OVER (PARTITION BY ideess, product ORDER BY ingestion_ts DESC) = 1
"""

CROSS_FILTERED_RANKINGS = f"""
WITH {CURRENT_PRICES_CTES},
members AS (
    SELECT product,
           CASE 0 WHEN grouping(rotulo) THEN 'rotulo' WHEN grouping(municipio) THEN 'municipio'
                  ELSE 'provincia' END AS level,
           provincia, municipio, rotulo, {_MEAN_AGGS}, {EXACT_MEAN} AS mean
    FROM current WHERE rotulo = 'ZURVANA'
    GROUP BY product, GROUPING SETS ((provincia), (provincia, municipio), (rotulo))
)
SELECT * EXCLUDE (mean), rank() OVER (PARTITION BY product, level ORDER BY mean)::INT AS price_rank
FROM members
"""

STATION_DRILLTHROUGH = f"""
WITH {CURRENT_PRICES_CTES},
steps AS (
    SELECT station_key, product, ingestion_ts, ideess, rotulo, direccion, municipio, provincia,
           price_eur_l, lag(price_eur_l) OVER {_KEY_WINDOW} AS previous_price,
           price_eur_l - previous_price AS delta
    FROM described WHERE ideess = '514'
)
SELECT *, {DIRECTION} AS direction FROM steps
WHERE ingestion_ts >= '2025-01-06 00:00:00+00' AND ingestion_ts < '2025-01-27 00:00:00+00'
"""

REPORT_SELECTION_HISTORY = f"""
WITH {CURRENT_PRICES_CTES},
steps AS (
    SELECT *, price_eur_l - lag(price_eur_l) OVER {_KEY_WINDOW} AS delta FROM described
    WHERE product IN ('Gasoleo A', 'Gasolina 95') AND provincia = 'VALDRAMIRA'
      AND rotulo = 'ZURVANA'
)
SELECT product, ingestion_ts, {_MEAN_AGGS}, min(price_eur_l) AS min_price, max(price_eur_l) AS max_price,
       count(*) FILTER (delta > 0) AS rises, count(*) FILTER (delta < 0) AS cuts,
       count(*) FILTER (delta = 0) AS unchanged, avg(delta) AS avg_delta
FROM steps
WHERE ingestion_ts >= '2025-01-13 01:00:00+00' AND ingestion_ts < '2025-01-27 01:00:00+00'
GROUP BY ALL
"""
