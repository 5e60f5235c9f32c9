"""Region, month and ride id derived from a trip record's source file metadata."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# New York City, which the collision reports cover, and neighbouring Jersey City.
CITY_REGION = "NYC"
NEIGHBOUR_REGION = "JC"
REGIONS = (CITY_REGION, NEIGHBOUR_REGION)

UNKNOWN_MONTH = "unknown"

_MONTH = r"20\d{4}"


def extract_region(source_file: str) -> Column:
    """Extract the region from the source file name's prefix, defaulting to ``CITY_REGION``."""
    return F.expr(
        f"IF(startswith({source_file}, '{NEIGHBOUR_REGION}'), "
        f"'{NEIGHBOUR_REGION}', '{CITY_REGION}')"
    )


def extract_month(path: str) -> Column:
    """Extract the first YYYYMM ('20' plus four digits) from a path, defaulting to 'unknown'."""
    return F.expr(f"coalesce(regexp_substr({path}, r'{_MONTH}'), '{UNKNOWN_MONTH}')")


def extract_member_month(csv_path: str) -> Column:
    """Extract the month from an archive member's path, defaulting to 'unknown'.

    The paths of any enclosing nested archives are ignored.
    """
    month = F.regexp_extract(csv_path, rf"(?is)^(?:.*\.zip/)?+.*?({_MONTH})", 1)
    return F.regexp_replace(month, "^$", UNKNOWN_MONTH)


def month_table_name() -> Column:
    """Build a table name like 'NYC_202106' from the ``region`` and ``yyyymm`` columns."""
    return F.expr("region || '_' || yyyymm")


def ride_id() -> Column:
    """Hash a record's source location into a 128-bit surrogate key, stable across rebuilds."""
    return F.expr(
        "md5(concat_ws(':', record_no, length(source_file), source_file, csv_path))"
    )
