"""Distances and map projections on latitude and longitude columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371
MERCATOR_RADIUS_M = 6378137
MERCATOR_MAX_LATITUDE = 85


def great_circle_km(lat1: str, lng1: str, lat2: str, lng2: str) -> Column:
    """Return the haversine distance between two points, or null if any coordinate is null."""
    return F.expr(f"""
        2 * {EARTH_RADIUS_KM} * asin(sqrt(
            pow(sin(radians({lat2} - {lat1}) / 2), 2)
            + cos(radians({lat1})) * cos(radians({lat2}))
              * pow(sin(radians({lng2} - {lng1}) / 2), 2)))
    """)


def mercator_x(lng: str) -> Column:
    """Return the Web Mercator easting in metres."""
    return F.expr(f"{MERCATOR_RADIUS_M} * radians({lng})")


def mercator_y(lat: str) -> Column:
    """Return the Web Mercator northing in metres, which is exactly 0 on the equator."""
    return F.expr(
        f"IF({lat} = 0, 0, {MERCATOR_RADIUS_M} * ln(tan(pi() / 4 + radians({lat}) / 2)))"
    )


def round_coordinate(coord: str) -> Column:
    """Round a mean coordinate to nine decimal places, with ties rounded away from zero.

    This masks floating-point summation error, except at a tie. The built-in ``round`` does the
    same through decimal conversion, which is many times slower.
    """
    rounded_sql = f"signum({coord}) * floor(abs({coord}) * 1e9 + 0.5) / 1e9"
    return F.expr(f"IF(abs({coord}) < 1e6, {rounded_sql}, {coord})")
