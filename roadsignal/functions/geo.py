"""A local map projection and SQL expressions for planar geometry in metres."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from roadsignal.functions.sql import column_map, double, is_finite

# Metres per degree of longitude at the equator, and per degree of latitude.
METRES_PER_LON_DEGREE = 111320
METRES_PER_LAT_DEGREE = 110540

POSITION = ["x_m", "y_m"]

# Aggregates for the bounding box of a group of points, and the distances from a point to the
# nearest point and the farthest corner of that box.
BOUNDING_BOX = {
    "x_min": "min(x_m)",
    "x_max": "max(x_m)",
    "y_min": "min(y_m)",
    "y_max": "max(y_m)",
}
MIN_DISTANCE_TO_BOX = "hypot(greatest(x_min - x_m, x_m - x_max, 0), greatest(y_min - y_m, y_m - y_max, 0))"
MAX_DISTANCE_TO_BOX = (
    "hypot(greatest(x_m - x_min, x_max - x_m), greatest(y_m - y_min, y_max - y_m))"
)


@dataclass(frozen=True)
class Projection:
    """Equirectangular projection around an origin, so that radii can be given in metres."""

    lat: float
    lon: float

    def with_metres(
        self, df: DataFrame, lat: str = "latitud", lon: str = "longitud"
    ) -> DataFrame:
        """Add ``x_m`` and ``y_m`` from latitude and longitude in degrees; both are null unless both are finite."""
        x = f"({lon} - {double(self.lon)}) * {METRES_PER_LON_DEGREE} * {self._narrowing}"
        y = f"({lat} - {double(self.lat)}) * {METRES_PER_LAT_DEGREE}"
        is_valid = f"{is_finite(x)} and {is_finite(y)}"
        return df.withColumns(
            column_map(
                x_m=f"if({is_valid}, {x}, null)", y_m=f"if({is_valid}, {y}, null)"
            )
        )

    def latitude(self, y: str = "y_m") -> str:
        return f"({y} / {METRES_PER_LAT_DEGREE} + {double(self.lat)})"

    def longitude(self, x: str = "x_m") -> str:
        return f"({x} / ({METRES_PER_LON_DEGREE} * {self._narrowing}) + {double(self.lon)})"

    @property
    def _narrowing(self) -> str:
        return double(math.cos(math.radians(self.lat)))


# The origin is the centre of the city covered by the reports.
CITY_PROJECTION = Projection(lat=19.36, lon=-99.13)


def cell_index(coordinate: str, cell_size: str) -> str:
    """Return the grid cell index along one axis, as a double so that no coordinate can overflow it."""
    scaled = f"({coordinate}) / {cell_size}"
    return f"if(abs({scaled}) < 1e18, double(floor({scaled})), {scaled})"
