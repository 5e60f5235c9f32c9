"""Graph queries on stations, streets and casualty grid cells."""

from pyspark.sql import DataFrame, SparkSession

from riderisk.analyses import hotspots, station_graph, streets
from riderisk.queries.shared_sql import CRASHES
from riderisk.sources.warehouse import read_crashes, read_table, read_trips

# Reflexive transitive closure of links: all (a, b) where a reaches b in zero or more hops.
_REACHABILITY_CTE = """reaches(a, b) AS (
  (SELECT a, a FROM links UNION SELECT b, b FROM links)
  UNION
  SELECT reaches.a, links.b FROM reaches JOIN links ON links.a = reaches.b
)"""


def station_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's centrality in the trip graph, used to size it on the risk map."""
    return station_graph.station_centrality(read_trips(spark, data_dir))


def station_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strongly connected components to identify isolated station groups and one-way depots."""
    return station_graph.station_components(read_table(spark, data_dir, "trips"))


STATION_COMPONENTS_SQL = f"""
WITH RECURSIVE links AS (
  SELECT DISTINCT [region, start_station_name] AS a, [region, end_station_name] AS b
  FROM trips WHERE start_station_name <> '' AND end_station_name <> ''
), {_REACHABILITY_CTE}
SELECT a[1] AS region, a[2] AS name, min(b[2]) AS component, count(*) AS component_size
FROM (SELECT a, b FROM reaches INTERSECT SELECT b, a FROM reaches) GROUP BY a
"""


def station_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve stations to canonical names across renames, misspellings and ID changes."""
    return station_graph.station_identities(read_table(spark, data_dir, "trips"))


STATION_IDENTITIES_SQL = f"""
WITH RECURSIVE seen AS (
  SELECT [region, name] AS station, region, id, count(*) AS times
  FROM (SELECT region, unnest([start_station_name, end_station_name]) AS name,
               unnest([start_station_id, end_station_id]) AS id
        FROM trips)
  WHERE name <> '' GROUP BY ALL
), totals AS (
  SELECT station, sum(times)::BIGINT AS sightings FROM seen GROUP BY station
), links AS (
  SELECT one.station AS a, coalesce(other.station, one.station) AS b
  FROM seen one LEFT JOIN seen other ON other.region = one.region AND other.id = nullif(one.id, '')
), {_REACHABILITY_CTE}
SELECT a[1] AS region, a[2] AS name, max(sightings) FILTER (a = b) AS sightings,
       first(b[2] ORDER BY totals.sightings DESC, b) AS canonical_name, count(*) AS group_size
FROM reaches JOIN totals ON station = b GROUP BY a
"""


def safest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shortest paths from the busiest station to all others, weighted by crash count."""
    return station_graph.safest_paths(
        read_trips(spark, data_dir), read_crashes(spark, data_dir)
    )


def casualty_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous high-liability zones of cyclist casualties."""
    return hotspots.casualty_hotspots(read_crashes(spark, data_dir))


CASUALTY_HOTSPOTS_SQL = f"""
WITH RECURSIVE hot AS (
  SELECT [floor(latitude / 0.0015), floor(longitude / 0.0015)]::BIGINT[] AS cell,
         count(*) AS crashes, sum(points) AS total
  FROM (SELECT *, 3 * ifnull(cyclist_injured::BIGINT, 0)
                  + 10 * ifnull(cyclist_killed::BIGINT, 0) AS points
        FROM {CRASHES} WHERE points > 0 AND (latitude <> 0 OR longitude <> 0))
  GROUP BY cell QUALIFY total > avg(total) OVER ()
), links AS (
  SELECT one.cell AS a, other.cell AS b
  FROM hot one JOIN hot other
    ON other.cell[1] BETWEEN one.cell[1] - 1 AND one.cell[1] + 1
   AND other.cell[2] BETWEEN one.cell[2] - 1 AND one.cell[2] + 1
), {_REACHABILITY_CTE}
SELECT zone[1] AS cell_row, zone[2] AS cell_col, count(*) AS cells,
       sum(crashes)::BIGINT AS crash_count, sum(total)::BIGINT AS severity
FROM hot JOIN (SELECT a AS cell, min(b) AS zone FROM reaches GROUP BY a) USING (cell) GROUP BY zone
"""


def street_route_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's distance along the street network."""
    return streets.street_route_lengths(
        read_trips(spark, data_dir),
        read_table(spark, data_dir, "street_nodes"),
        read_table(spark, data_dir, "street_segments"),
    )


def street_segment_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute crashes per distance ridden by street segment, assuming shortest-path routing."""
    return streets.street_segment_risk(
        read_trips(spark, data_dir),
        read_crashes(spark, data_dir),
        read_table(spark, data_dir, "street_nodes"),
        read_table(spark, data_dir, "street_segments"),
    )
