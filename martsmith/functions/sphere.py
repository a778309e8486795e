"""Positions and distances on a spherical Earth. Coordinates are in degrees."""

from __future__ import annotations

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(lat: str = "lat", lon: str = "lon") -> str:
    """Check that latitude and longitude are within their valid ranges."""
    return f"({lat} >= -90 AND {lat} <= 90 AND {lon} >= -180 AND {lon} <= 180)"


def haversine_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Return the great-circle distance in km, or null if any coordinate is null."""
    half_chord = (
        f"sqrt(pow(sin(radians({lat_b} - {lat_a}) / 2), 2)"
        f" + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2))"
    )
    # For antipodal points, rounding error can push the half chord just above 1, where asin is undefined.
    return f"({2 * EARTH_RADIUS_KM}D * nanvl(asin({half_chord}), pi() / 2))"


def unit_vector(lat: str = "lat", lon: str = "lon") -> tuple[str, str, str]:
    """Convert a point to x, y and z on the unit sphere, which avoids edge cases at the date line and the poles."""
    return (
        f"cos(radians({lat})) * cos(radians({lon}))",
        f"cos(radians({lat})) * sin(radians({lon}))",
        f"sin(radians({lat}))",
    )
