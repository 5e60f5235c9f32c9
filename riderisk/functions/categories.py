"""Rider segments, vehicle groups and borough codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lowercase rider type values from the current and legacy file formats.
MEMBER_TYPES = ("member", "subscriber")
CASUAL_TYPES = ("casual", "customer")

# Exact vehicle type values in crash reports, by vehicle group.
VEHICLE_GROUPS = {
    "SUV / Wagon": ("SPORT UTILITY / STATION WAGON", "SUV"),
    "Trucks & Vans": ("PICK-UP TRUCK", "VAN", "Box Truck"),
    "Passenger Car": ("PASSENGER VEHICLE", "Sedan"),
    "Taxi / Uber": ("TAXI", "Livery Vehicle"),
    "Bus / Heavy": ("Bus", "BUS"),
}

# Label encoding of the borough feature for the high-risk classifier.
BOROUGH_CODES = {"MANHATTAN": 1, "BROOKLYN": 2, "QUEENS": 3, "BRONX": 4}


def rider_segment(rider_type: str = "member_casual") -> Column:
    """Map a rider type to 'Member' or 'Casual'. Null and unknown values map to 'Casual'."""
    return F.expr(
        f"IF({_case_insensitive_in_sql(rider_type, MEMBER_TYPES)}, 'Member', 'Casual')"
    )


def rider_class(rider_type: str = "member_casual") -> Column:
    """'Annual Member', 'Casual Rider', or 'Other' for a missing or unknown rider type."""
    return F.expr(
        f"""CASE WHEN {_case_insensitive_in_sql(rider_type, MEMBER_TYPES)} THEN 'Annual Member'
                           WHEN {_case_insensitive_in_sql(rider_type, CASUAL_TYPES)} THEN 'Casual Rider'
                           ELSE 'Other' END"""
    )


def vehicle_group(vehicle: str = "vehicle_1") -> Column:
    """Map a vehicle type to its group by exact match, defaulting to 'Other'."""
    cases = [
        f"WHEN {vehicle} IN {types} THEN '{group}'"
        for group, types in VEHICLE_GROUPS.items()
    ]
    return F.expr(f"CASE {' '.join(cases)} ELSE 'Other' END")


def borough_code(borough: str = "borough") -> Column:
    """Map a borough to its numeric code by exact match, defaulting to 0."""
    cases = [f"WHEN '{name}' THEN {code}" for name, code in BOROUGH_CODES.items()]
    return F.expr(f"CASE {borough} {' '.join(cases)} ELSE 0 END")


def _case_insensitive_in_sql(rider_type: str, values: tuple[str, ...]) -> str:
    """Build a case-insensitive IN predicate for a rider type.

    Nearly every trip uses a common case variant, so an exact-match fast path avoids case folding.
    """
    variants = _common_case_variants(MEMBER_TYPES + CASUAL_TYPES)
    regex_sql = rf"{rider_type} RLIKE r'(?i)^({'|'.join(values)})\z'"
    return f"IF({rider_type} IN {variants}, {rider_type} IN {_common_case_variants(values)}, {regex_sql})"


def _common_case_variants(rider_types: tuple[str, ...]) -> tuple[str, ...]:
    return rider_types + tuple(map(str.title, rider_types))
