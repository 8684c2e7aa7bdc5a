"""Price feed schema: the station list key and the mapping between JSON fields and columns."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class Product:
    """A product's dimension key and name, source JSON field and flattened column name."""

    key: int
    name: str
    field: str
    column: str


@dataclass(frozen=True)
class Feed:
    """JSON keys of a feed. Keys are matched exactly, so a misspelled key yields null."""

    list_key: str
    id_field: str
    text_fields: Mapping[str, str]
    coordinate_fields: Mapping[str, str]
    products: tuple[Product, ...]

    @property
    def fields(self) -> dict[str, str]:
        """Mapping from column name to JSON key for every loaded field."""
        price_fields = {product.column: product.field for product in self.products}
        return {
            "ideess": self.id_field,
            **self.text_fields,
            **self.coordinate_fields,
            **price_fields,
        }


# Products and JSON keys of the Spanish service-station price feed.
DIESEL = Product(1, "Gasoleo A", "Precio Gasoleo A", "gasoleo_a")
PETROL = Product(2, "Gasolina 95", "Precio Gasolina 95 E5", "gasolina_95")
ADBLUE = Product(3, "AdBlue", "Precio AdBlue", "adblue")

FUEL_FEED = Feed(
    list_key="ListaEESSPrecio",
    id_field="IDEESS",
    text_fields={
        "rotulo": "Rótulo",
        "direccion": "Dirección",
        "municipio": "Municipio",
        "provincia": "Provincia",
        "ccaa": "CCAA",
    },
    coordinate_fields={"lat": "Latitud", "lon": "Longitud (WGS84)"},
    products=(DIESEL, PETROL, ADBLUE),
)
