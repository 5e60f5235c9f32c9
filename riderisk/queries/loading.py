"""Queries that plan ingestion, harmonize raw records and update the master tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riderisk.queries.shared_sql import CRASHES
from riderisk.sources import archives, collision_store, harmonize, trip_master
from riderisk.sources.harmonize import FIELD_HEADERS, RECORD_KEY
from riderisk.sources.warehouse import MONTH_PARTITION_COLUMNS, read_table
from riderisk.storage.scratch import new_scratch_path, stage

_MEMBER_COLUMNS = [
    *archives.MEMBER_KEY,
    *MONTH_PARTITION_COLUMNS,
    "table_name",
    "size_bytes",
]


def archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively list the trip CSVs in the source files, with their target monthly tables."""
    members = archives.list_members(read_table(spark, data_dir, "trip_archives"))
    return members.filter("error IS NULL").select(*_MEMBER_COLUMNS)


def source_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive member count and total bytes for each target monthly table."""
    return (
        archive_members(spark, data_dir)
        .groupBy(*MONTH_PARTITION_COLUMNS, "table_name")
        .agg(F.expr("count(*) AS members"), F.expr("sum(size_bytes) AS size_bytes"))
    )


def pending_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List archive members not yet in the manifest, with their target monthly tables."""
    members = archives.list_pending_members(
        read_table(spark, data_dir, "trip_archives"),
        read_table(spark, data_dir, "loaded_members"),
    )
    return members.filter("error IS NULL").select(*_MEMBER_COLUMNS)


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize schema drift across trip files, including the master fields each header lacks."""
    return harmonize.summarize_header_drift(read_table(spark, data_dir, "trips_raw"))


def _fields_by_header_count_sql(count_condition: str) -> str:
    field_exprs = ", ".join(
        f"if(len(list_intersect(header_names, {list(headers)})) {count_condition}, '{field}', NULL)"
        for field, headers in FIELD_HEADERS.items()
    )
    return f"coalesce(array_to_string(list_sort([{field_exprs}]), ','), '')"


HEADER_DRIFT_SQL = f"""
SELECT coalesce(array_to_string(header_names, ','), '') AS header,
       count(DISTINCT (source_file, csv_path)) AS members,
       count(DISTINCT (source_file, csv_path, record_no)) AS records,
       min({_fields_by_header_count_sql("= 0")}) AS missing_fields,
       min({_fields_by_header_count_sql("> 1")}) AS ambiguous_fields
FROM trips_raw GROUP BY 1
"""


def harmonize_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize raw records from any header layout to the typed trip schema."""
    return harmonize.harmonize(read_table(spark, data_dir, "trips_raw"))


def _cell_value_sql(headers: tuple[str, ...]) -> str:
    positions = ", ".join(
        f"list_position(header_names, '{header}')" for header in headers
    )
    return f"cell_values[coalesce({positions})]"


def _parse_timestamp_sql(field: str) -> str:
    iso_formats = [
        f"%Y-%m-%d{sep}%H:%M{seconds}"
        for sep in " T"
        for seconds in ("", ":%S", ":%S.%f")
    ]
    formats = ["%Y-%m-%d", *iso_formats, "%m/%d/%Y %H:%M", "%m/%d/%Y %H:%M:%S"]
    return f"try_strptime(trim({field}, ' '), {formats}) AS {field}"


def _parse_coordinate_sql(field: str) -> str:
    cast_expr = f"try_cast({field} AS DOUBLE)"
    return f"if(isfinite({cast_expr}), {cast_expr}, NULL) AS {field}"


def _clean_station_id_sql(field: str) -> str:
    return f"if(suffix({field}, '.0'), left({field}, -2), {field}) AS {field}"


HARMONIZE_TRIPS_SQL = f"""
WITH cells AS (
  SELECT source_file, csv_path, record_no,
         md5(concat_ws(':', record_no, length(source_file), source_file, csv_path)) AS ride_id,
         if(source_file LIKE 'JC%', 'JC', 'NYC') AS region,
         coalesce(regexp_extract_all(regexp_split_to_array(csv_path, '(?i)[.]zip/')[-1],
                                     '20[0-9]{{4}}')[1], 'unknown') AS yyyymm,
         {", ".join(f"{_cell_value_sql(headers)} AS {field}" for field, headers in FIELD_HEADERS.items())}
  FROM trips_raw
), typed AS (
  SELECT * REPLACE ({_parse_timestamp_sql("started_at")}, {_parse_timestamp_sql("ended_at")},
                    {_clean_station_id_sql("start_station_id")}, {_clean_station_id_sql("end_station_id")},
                    {_parse_coordinate_sql("start_lat")}, {_parse_coordinate_sql("start_lng")},
                    {_parse_coordinate_sql("end_lat")}, {_parse_coordinate_sql("end_lng")})
  FROM cells
)
SELECT *, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_seconds FROM typed
"""


def _per_record_sql(columns: str) -> str:
    return f"SELECT source_file, csv_path, record_no, {columns} FROM ({HARMONIZE_TRIPS_SQL})"


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw record's start and end timestamps from any supported source format."""
    return harmonize_trips(spark, data_dir).select(
        *RECORD_KEY, "started_at", "ended_at"
    )


PARSE_TIMESTAMPS_SQL = _per_record_sql("started_at, ended_at")


def clean_station_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the spurious '.0' suffix from each raw record's start and end station IDs."""
    trips = harmonize_trips(spark, data_dir)
    return trips.select(*RECORD_KEY, "start_station_id", "end_station_id")


CLEAN_STATION_IDS_SQL = _per_record_sql("start_station_id, end_station_id")


def assign_ride_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one ride ID per distinct raw record, for tracing a trip to its source file."""
    return harmonize_trips(spark, data_dir).select(*RECORD_KEY, "ride_id").distinct()


ASSIGN_RIDE_IDS_SQL = f"SELECT DISTINCT * FROM ({_per_record_sql('ride_id')})"


def trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each raw record's duration in fractional seconds, which may be negative."""
    return harmonize_trips(spark, data_dir).select(*RECORD_KEY, "duration_seconds")


TRIP_DURATION_SQL = _per_record_sql("duration_seconds")


def consolidate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trip master tables for both regions from raw records and read them back."""
    warehouse_dir = new_scratch_path(spark, "warehouse")
    trips = trip_master.build_deduplicated_master_trips(
        read_table(spark, data_dir, "trips_raw")
    )
    trip_master.overwrite_master(trips, warehouse_dir)
    return trip_master.read_master(spark, warehouse_dir)


CONSOLIDATE_TRIPS_SQL = (
    f"SELECT DISTINCT * FROM ({HARMONIZE_TRIPS_SQL}) WHERE yyyymm <> 'unknown'"
)


def append_landed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge raw records into a copy of the master table and summarize each monthly partition.

    The batch is merged twice to simulate a job retry. The merge is idempotent, so the second
    run adds no rows.
    """
    warehouse_dir = new_scratch_path(spark, "warehouse")
    existing_trips = read_table(spark, data_dir, "trips")
    trip_master.overwrite_master(
        trip_master.repartition_by_month(existing_trips), warehouse_dir
    )
    raw_trips = read_table(spark, data_dir, "trips_raw")
    staged_batch = stage(
        trip_master.build_deduplicated_master_trips(raw_trips), "delivery"
    )
    trip_master.merge_trips(staged_batch, warehouse_dir)
    trip_master.merge_trips(staged_batch, warehouse_dir)
    return (
        trip_master.read_master(spark, warehouse_dir)
        .groupBy(*MONTH_PARTITION_COLUMNS)
        .agg(
            F.expr("count_if(record_no IS NULL) AS trips_before"),
            F.expr("count(record_no) AS trips_added"),
            F.expr("count(*) AS trips_after"),
            F.expr("max(started_at) AS last_started_at"),
        )
    )


APPEND_LANDED_TRIPS_SQL = f"""
SELECT region, yyyymm, count(*) FILTER (stored) AS trips_before,
       count(*) FILTER (NOT stored) AS trips_added, count(*) AS trips_after,
       max(started_at) AS last_started_at
FROM (SELECT region, yyyymm, started_at, true AS stored FROM trips
      UNION ALL
      SELECT region, yyyymm, started_at, false FROM ({CONSOLIDATE_TRIPS_SQL}))
GROUP BY region, yyyymm
"""


def upsert_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned collision table after inserts, updates and deletes from later exports."""
    warehouse_dir = new_scratch_path(spark, "warehouse")
    collision_store.create_store(
        read_table(spark, data_dir, "collisions_all"), warehouse_dir
    )
    collision_store.merge_updates(
        read_table(spark, data_dir, "collision_updates"), warehouse_dir
    )
    return collision_store.read_store(spark, warehouse_dir)


UPSERT_COLLISIONS_SQL = f"""
SELECT DISTINCT *, NULL::TIMESTAMP AS exported_at, 'kept' AS change
FROM {CRASHES} WHERE collision_id NOT IN (SELECT collision_id FROM collision_updates)
UNION ALL BY NAME
SELECT *, if(collision_id IN (SELECT collision_id FROM {CRASHES}), 'updated', 'inserted') AS change
FROM collision_updates
QUALIFY row_number() OVER (PARTITION BY collision_id ORDER BY exported_at DESC) = 1
    AND latitude IS NOT NULL AND longitude IS NOT NULL
"""
