"""DuckDB SQL queries for the star view, current prices and rankings."""

from forecourt.plans.shared_sql import (
    ATTRIBUTE_COLUMNS,
    CURRENT_PRICES_CTES,
    EXACT_MEAN,
    PROVINCE_RANKING,
    STATIONS_CTE,
)

_MEAN_AGGS = "count(*) AS stations, avg(price_eur_l) AS avg_price"

STAR_VIEW = f"""
WITH {STATIONS_CTE}
SELECT station_key, product, f.ingestion_ts, price_eur_l, f.ideess, {ATTRIBUTE_COLUMNS},
       fecha, hora, dia, mes, ano
FROM gold_facts f
JOIN stations USING (station_key)
JOIN gold_products USING (product_key)
JOIN gold_datetimes USING (datetime_key)
"""

CURRENT_PRICES = f"""
WITH {CURRENT_PRICES_CTES}
SELECT station_key, product, ideess, rotulo, municipio, provincia, ingestion_ts, price_eur_l,
       ingestion_ts < max(ingestion_ts) OVER () - INTERVAL 24 HOUR AS is_stale
FROM current
"""

RANK_PROVINCES = f"WITH {CURRENT_PRICES_CTES} {PROVINCE_RANKING}"

RANK_MUNICIPALITIES = f"""
WITH {CURRENT_PRICES_CTES}
SELECT product, provincia, municipio, {_MEAN_AGGS},
       rank() OVER (PARTITION BY product ORDER BY {EXACT_MEAN})::INT AS price_rank
FROM current GROUP BY product, provincia, municipio
"""

RANK_BRANDS = f"""
WITH {CURRENT_PRICES_CTES}
SELECT product, rotulo, {_MEAN_AGGS},
       rank() OVER (PARTITION BY product ORDER BY {EXACT_MEAN})::INT AS price_rank
FROM current GROUP BY product, rotulo
"""

# Ranking name -> (filter columns, additional columns identifying the ranked members).
_LINKED_RANKINGS = {
    "rotulo_in_municipio": ("provincia, municipio", "rotulo"),
    "municipio_in_provincia": ("provincia", "municipio"),
    "rotulo_in_provincia": ("provincia", "rotulo"),
    "provincia_in_rotulo": ("rotulo", "provincia"),
    "municipio_in_rotulo": ("rotulo", "provincia, municipio"),
}

REPORT_TERRITORY_PAGE = f"WITH {CURRENT_PRICES_CTES}" + "UNION ALL BY NAME".join(f"""
    SELECT product, '{ranking}' AS ranking, {filter_cols}, {member_cols}, {_MEAN_AGGS},
           rank() OVER (PARTITION BY product, {filter_cols} ORDER BY {EXACT_MEAN})::INT AS price_rank
    FROM current GROUP BY product, {filter_cols}, {member_cols}
    """ for ranking, (filter_cols, member_cols) in _LINKED_RANKINGS.items())

TERRITORY_PRICE_ROLLUP = f"""
WITH {CURRENT_PRICES_CTES}
SELECT product,
       CASE grouping(ccaa, provincia, municipio)
            WHEN 0 THEN 'municipio' WHEN 1 THEN 'provincia' WHEN 3 THEN 'ccaa' ELSE 'total'
       END AS level,
       ccaa, provincia, municipio, count(*) AS stations, min(price_eur_l) AS min_price,
       max(price_eur_l) AS max_price, avg(price_eur_l) AS avg_price,
       median(price_eur_l::DOUBLE) AS median_price
FROM current GROUP BY product, ROLLUP (ccaa, provincia, municipio)
"""

BRAND_LOCAL_PREMIUM = f"""
WITH {CURRENT_PRICES_CTES},
rivalled AS (
    SELECT product, own.rotulo, own.station_key, own.price_eur_l,
           avg(rival.price_eur_l) AS rival_mean, min(rival.price_eur_l) AS rival_best
    FROM current own JOIN current rival USING (product, provincia, municipio)
    WHERE own.rotulo <> rival.rotulo
    GROUP BY ALL
)
SELECT product, rotulo, {_MEAN_AGGS}, avg(rival_mean) AS rival_price,
       count(*) FILTER (price_eur_l < rival_best) AS undercutting
FROM rivalled GROUP BY ALL
"""
