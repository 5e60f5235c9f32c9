"""Subqueries and expressions shared by the SQL queries."""

NYC_TRIPS = "(SELECT * FROM trips WHERE region = 'NYC')"

CRASHES = "(SELECT * FROM collisions_all WHERE latitude IS NOT NULL AND longitude IS NOT NULL)"

USER_TYPE = "if(lower(member_casual) IN ('member', 'subscriber'), 'Member', 'Casual')"


def haversine_km(lat1: str, lng1: str, lat2: str, lng2: str) -> str:
    """Build a SQL expression for the great-circle distance between two points, in km."""
    return f"""(12742 * asin(sqrt(
        sin(radians({lat2} - {lat1}) / 2) ** 2
        + cos(radians({lat1})) * cos(radians({lat2})) * sin(radians({lng2} - {lng1}) / 2) ** 2)))"""
