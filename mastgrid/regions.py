"""Geographic types used to scope jobs, and their default values."""

from typing import NamedTuple


class BBox(NamedTuple):
    """A bounding box in degrees. Longitude is x and latitude is y."""

    xmin: float
    ymin: float
    xmax: float
    ymax: float


class Country(NamedTuple):
    """A country's identifiers across data sources: name, ISO code and mobile country code (MCC)."""

    name: str
    iso_code: str
    mcc: int


class MapTile(NamedTuple):
    """A Web Mercator map tile."""

    zoom: int
    x: int
    y: int


DEFAULT_REGION = BBox(-59.95, 13.03, -59.35, 13.40)
DEFAULT_COUNTRY = Country("Barbados", "BB", 342)
DEFAULT_MAP_TILE = MapTile(12, 1370, 1896)
