"""Column names and types shared across all layers."""

INGESTION_TS = "ingestion_ts"
PRICE = "price_eur_l"

PRICE_TYPE = "decimal(10,3)"
COORDINATE_TYPE = "decimal(10,6)"

# Station brand, address, municipality, province, region and coordinates.
STATION_ATTRIBUTES = (
    "rotulo",
    "direccion",
    "municipio",
    "provincia",
    "ccaa",
    "lat",
    "lon",
)

# The merge action applied to a row during a load.
ACTION = "action"
INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "kept"

# Statuses in the ingestion log and the run log.
SUCCESS = "SUCCESS"
DUPLICATE = "DUPLICATE"
ERROR = "ERROR"
