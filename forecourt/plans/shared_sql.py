"""DuckDB SQL expressions and CTEs shared by the ``*_sql`` modules."""

ATTRIBUTE_COLUMNS = "rotulo, direccion, municipio, provincia, ccaa, lat, lon"

# Surrogate key for a new station, derived from the ideess column.
STATION_KEY = """
    CASE WHEN regexp_full_match(ideess, '[1-9][0-9]{0,17}')
         THEN try_cast(ideess AS BIGINT) + 2000000000000000000
         ELSE ('0x' || left(md5(ideess), 15))::BIGINT END
"""

UTC_DATE = "(ingestion_ts AT TIME ZONE 'UTC')::DATE"
SLOT_START = (
    "time_bucket(INTERVAL 3 HOUR, ingestion_ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC'"
)

# Mean price in units of 1e-18 euros, so means can be compared without floating-point error.
EXACT_MEAN = "sum((price_eur_l * 1000)::HUGEINT) * 1000000000000000 // count(*)"

DIRECTION = (
    "CASE sign(delta) WHEN 1 THEN 'up' WHEN -1 THEN 'down' WHEN 0 THEN 'flat' END"
)

DOCUMENTS_CTES = """
texts AS (
    SELECT *, if(starts_with(body, chr(65279)), body[2:], body) AS payload FROM feed_documents
),
documents AS (
    SELECT *, try_cast(payload AS JSON) AS parsed, parsed -> '$.ListaEESSPrecio' AS list,
           if(json_type(list) = 'ARRAY', json_array_length(list), NULL)::BIGINT AS record_count
    FROM texts
),
first_valid AS (
    SELECT * FROM documents WHERE record_count IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ingestion_id ORDER BY delivery_id) = 1
)
"""

# Requires a preceding CTE named captures.
CAPTURE_LISTINGS_CTES = """
lists AS (
    SELECT * EXCLUDE (payload), try_cast(payload AS JSON) -> '$.ListaEESSPrecio' AS stations
    FROM captures
),
elements AS (
    SELECT * EXCLUDE (stations), unnest(stations -> '$[*]') AS element,
           unnest(range(json_array_length(stations)::BIGINT))::INT AS pos
    FROM lists WHERE json_type(stations) = 'ARRAY'
),
listings AS (
    SELECT *, element ->> '$.IDEESS' AS ideess,
           trim(element ->> '$."Rótulo"', ' ') AS rotulo,
           trim(element ->> '$."Dirección"', ' ') AS direccion,
           trim(element ->> '$.Municipio', ' ') AS municipio,
           trim(element ->> '$.Provincia', ' ') AS provincia,
           trim(element ->> '$.CCAA', ' ') AS ccaa,
           element ->> '$.Latitud' AS lat_text,
           element ->> '$."Longitud (WGS84)"' AS lon_text,
           element ->> '$."Precio Gasoleo A"' AS gasoleo_a_text,
           element ->> '$."Precio Gasolina 95 E5"' AS gasolina_95_text,
           element ->> '$."Precio AdBlue"' AS adblue_text,
           try_cast(replace(lat_text, ',', '.') AS DECIMAL(10, 6)) AS lat,
           try_cast(replace(lon_text, ',', '.') AS DECIMAL(10, 6)) AS lon,
           try_cast(replace(gasoleo_a_text, ',', '.') AS DECIMAL(10, 3)) AS gasoleo_a,
           try_cast(replace(gasolina_95_text, ',', '.') AS DECIMAL(10, 3)) AS gasolina_95,
           try_cast(replace(adblue_text, ',', '.') AS DECIMAL(10, 3)) AS adblue
    FROM elements
),
quotes AS (
    SELECT *, unnest(['Gasoleo A', 'Gasolina 95', 'AdBlue']) AS product,
           unnest([gasoleo_a_text, gasolina_95_text, adblue_text]) AS price_text,
           unnest([gasoleo_a, gasolina_95, adblue]) AS price_eur_l
    FROM listings
),
valid_quotes AS (SELECT * FROM quotes WHERE ideess IS NOT NULL AND price_eur_l IS NOT NULL)
"""

LISTINGS_CTES = f"captures AS (SELECT * FROM raw_captures), {CAPTURE_LISTINGS_CTES}"

STATIONS_CTE = f"""
stations AS (
    SELECT * FROM gold_stations
    QUALIFY row_number() OVER (PARTITION BY station_key ORDER BY ideess, {ATTRIBUTE_COLUMNS}) = 1
)
"""

UNIQUE_SILVER_STATIONS_CTE = f"""
unique_silver_stations AS (
    SELECT * FROM silver_stations
    QUALIFY row_number() OVER (PARTITION BY ideess ORDER BY {ATTRIBUTE_COLUMNS}) = 1
)
"""

KEYED_FACTS_CTE = """
keyed_facts AS (
    SELECT min(station_key) AS station_key, product_key, min(datetime_key) AS datetime_key, ideess,
           ingestion_ts, min(price_eur_l) AS price_eur_l
    FROM silver_prices
    JOIN gold_stations USING (ideess)
    JOIN gold_products USING (product)
    JOIN gold_datetimes USING (ingestion_ts)
    WHERE price_eur_l IS NOT NULL
    GROUP BY ideess, product_key, ingestion_ts
)
"""

# Observations per station id and product, each with the previous price and timestamp.
PRICE_STEPS_CTES = """
observations AS (
    SELECT ideess, product, ingestion_ts, min(price_eur_l) AS price_eur_l
    FROM gold_facts JOIN gold_products USING (product_key)
    WHERE price_eur_l IS NOT NULL
    GROUP BY ALL
),
steps AS (
    SELECT *, lag(price_eur_l) OVER series AS previous_price,
           lag(ingestion_ts) OVER series AS previous_ts,
           price_eur_l - lag(price_eur_l) OVER series AS delta
    FROM observations
    WINDOW series AS (PARTITION BY ideess, product ORDER BY ingestion_ts)
)
"""

# Observations joined to station attributes, and the latest one per station key and product.
CURRENT_PRICES_CTES = f"""
{STATIONS_CTE},
described AS (
    SELECT * FROM (
        SELECT station_key, product_key, ingestion_ts, min(price_eur_l) AS price_eur_l
        FROM gold_facts WHERE price_eur_l IS NOT NULL GROUP BY ALL
    )
    JOIN gold_products USING (product_key)
    JOIN stations USING (station_key)
),
current AS (
    SELECT * FROM described
    QUALIFY row_number() OVER (PARTITION BY station_key, product ORDER BY ingestion_ts DESC) = 1
),
located AS (SELECT * FROM current WHERE abs(lat) <= 90 AND abs(lon) <= 180)
"""

# Ranks provinces by mean price. Requires a preceding CTE named current.
PROVINCE_RANKING = f"""
SELECT product, provincia, count(*) AS stations, avg(price_eur_l) AS avg_price,
       rank() OVER (PARTITION BY product ORDER BY {EXACT_MEAN})::INT AS price_rank
FROM current GROUP BY product, provincia
"""
