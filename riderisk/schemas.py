"""Schemas of the stored tables. Timestamps are wall-clock times; coordinates are in degrees."""

TRIPS_SCHEMA = """
    ride_id string, region string, yyyymm string,
    started_at timestamp_ntz, ended_at timestamp_ntz,
    start_station_name string, start_station_id string,
    end_station_name string, end_station_id string,
    start_lat double, start_lng double, end_lat double, end_lng double,
    member_casual string
"""

LINEAGE_FIELDS = "source_file string, csv_path string, record_no bigint"

# Ingestion output: source record lineage, trip columns and trip duration.
TRIP_MASTER_SCHEMA = f"{LINEAGE_FIELDS}, {TRIPS_SCHEMA}, duration_seconds double"

TRIP_RECORDS_SCHEMA = (
    f"{LINEAGE_FIELDS}, header_names array<string>, cell_values array<string>"
)

LANDED_RECORDS_SCHEMA = f"{TRIP_RECORDS_SCHEMA}, region string, yyyymm string"

MANIFEST_SCHEMA = """
    source_file string, csv_path string, table_name string, row_count bigint,
    ingested_at timestamp_ntz
"""

QUARANTINE_SCHEMA = """
    source_file string, csv_path string, line_no bigint, reason string,
    expected_fields int, found_fields int, line_bytes binary
"""

FAILURES_SCHEMA = """
    path string, source_file string, entry_path string, reason string, detail string,
    failed_at timestamp_ntz
"""

CRASH_FIELDS = """
    crash_date date, crash_second int, borough string, zip_code string,
    latitude double, longitude double, on_street string,
    cyclist_injured int, cyclist_killed int, factor_1 string, vehicle_1 string
"""

COLLISIONS_SCHEMA = f"collision_id bigint, {CRASH_FIELDS}"

COLLISION_UPDATES_SCHEMA = (
    f"collision_id bigint, exported_at timestamp_ntz, {CRASH_FIELDS}"
)

COLLISION_REVISIONS_SCHEMA = (
    f"{COLLISIONS_SCHEMA}, exported_at timestamp_ntz, change string"
)

ARCHIVE_FILES_SCHEMA = (
    "source_file string, published_at timestamp_ntz, file_bytes binary"
)

EXPORT_FILES_SCHEMA = "file_name string, csv_text string"

TABLE_SCHEMAS = {
    "trips": TRIPS_SCHEMA,
    "trips_raw": TRIP_RECORDS_SCHEMA,
    "trip_archives": ARCHIVE_FILES_SCHEMA,
    "bulk_archives": ARCHIVE_FILES_SCHEMA,
    "loaded_members": "source_file string, csv_path string, ingested_at timestamp_ntz",
    "ingest_manifest": MANIFEST_SCHEMA,
    "trip_failures": FAILURES_SCHEMA,
    "collision_failures": FAILURES_SCHEMA,
    "trips_rejected": QUARANTINE_SCHEMA,
    "collisions_all": COLLISIONS_SCHEMA,
    "collisions": COLLISIONS_SCHEMA,
    "collision_updates": COLLISION_UPDATES_SCHEMA,
    "collision_files": EXPORT_FILES_SCHEMA,
    "bulk_collision_files": EXPORT_FILES_SCHEMA,
    "neighborhoods": "zip string, neighborhood string",
    "street_nodes": "node_id bigint, lat double, lng double",
    "street_segments": """
        segment_id bigint, from_node bigint, to_node bigint, length_m int,
        street_name string, bike_lane boolean
    """,
}
