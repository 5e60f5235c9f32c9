"""Queries on the network of station-to-station routes."""

from pyspark.sql import DataFrame, SparkSession

from riderisk.analyses import routes
from riderisk.plans.route_network import export_riskiest_routes, store_route_network
from riderisk.queries.shared_sql import NYC_TRIPS
from riderisk.sources.warehouse import read_crashes, read_trips
from riderisk.storage.scratch import new_scratch_path, stage

_ROUTES_SQL = f"""
SELECT start_station_name AS source, end_station_name AS target,
       count(start_lat + end_lat) AS volume,
       round(avg(start_lat), 9) AS s_lat, round(avg(start_lng), 9) AS s_lng,
       round(avg(end_lat), 9) AS e_lat, round(avg(end_lng), 9) AS e_lng
FROM {NYC_TRIPS} WHERE source || target IS NOT NULL GROUP BY source, target HAVING volume > 0
"""

MAP_BOUNDS_FILTER = """s_lat > 40.6 AND s_lat < 40.9 AND s_lng > -74.1 AND s_lng < -73.8
  AND e_lat > 40.6 AND e_lat < 40.9 AND e_lng > -74.1 AND e_lng < -73.8"""


def _scored_routes_sql(routes_sql: str) -> str:
    return f"""
    WITH chosen AS ({routes_sql}), hits AS (
      SELECT source, target, count(*) AS hits
      FROM chosen JOIN collisions_all
        ON latitude BETWEEN least(s_lat, e_lat) AND greatest(s_lat, e_lat)
       AND longitude BETWEEN least(s_lng, e_lng) AND greatest(s_lng, e_lng)
      WHERE e_lat + e_lng IS NOT NULL GROUP BY ALL
    )
    SELECT chosen.*, coalesce(hits, 0) AS path_accidents,
           if(s_lat = e_lat AND s_lng = e_lng, 0.0001,
              sqrt((s_lat - e_lat) ** 2 + (s_lng - e_lng) ** 2)) AS dist_deg,
           1000 * path_accidents / (volume * dist_deg) AS risk_ratio
    FROM chosen LEFT JOIN hits USING (source, target)
    """


def _build_route_network(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.route_network(
        read_trips(spark, data_dir), read_crashes(spark, data_dir)
    )


def route_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 500 busiest routes with their mean endpoint coordinates."""
    return routes.top_routes(read_trips(spark, data_dir))


ROUTE_COORDINATES_SQL = f"{_ROUTES_SQL} ORDER BY volume DESC, source, target LIMIT 500"


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 500 busiest routes with exact trip counts."""
    return route_coordinates(spark, data_dir).select("source", "target", "volume")


TOP_ROUTES_SQL = f"SELECT source, target, volume FROM ({ROUTE_COORDINATES_SQL})"


def geofence_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the 500 busiest routes to the risk map's bounding box."""
    return routes.filter_to_map_bounds(route_coordinates(spark, data_dir))


GEOFENCE_ROUTES_SQL = (
    f"SELECT * FROM ({ROUTE_COORDINATES_SQL}) WHERE {MAP_BOUNDS_FILTER}"
)


def route_risk_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the top-500 route network and return its edges, scored by crashes per trip distance."""
    trips = read_trips(spark, data_dir)
    crashes = read_crashes(spark, data_dir)
    return store_route_network(
        trips, crashes, new_scratch_path(spark, "route-network")
    ).edges


ROUTE_RISK_GRAPH_SQL = _scored_routes_sql(ROUTE_COORDINATES_SQL)


def all_route_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every route by crash count, normalised by trip volume and distance."""
    return routes.all_route_risk(
        read_trips(spark, data_dir), read_crashes(spark, data_dir)
    )


ALL_ROUTE_RISK_SQL = _scored_routes_sql(_ROUTES_SQL)


def riskiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 highest-risk routes among the busiest and export them as CSV."""
    edges = stage(_build_route_network(spark, data_dir), "route-network").frame
    ranking = export_riskiest_routes(edges, new_scratch_path(spark, "route-report"))
    return ranking.drop(*routes.ROUTE_ENDPOINT_COLUMNS)


RISKIEST_ROUTES_SQL = f"""
SELECT (row_number() OVER (ORDER BY risk_ratio DESC NULLS LAST, source, target))::INT AS position,
       source, target, volume, path_accidents, dist_deg, risk_ratio
FROM ({ROUTE_RISK_GRAPH_SQL}) ORDER BY position LIMIT 25
"""


def network_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, crashes and risk across the route network."""
    return routes.network_summary(_build_route_network(spark, data_dir))


NETWORK_SUMMARY_SQL = f"""
SELECT count(*) AS edge_count, sum(volume)::BIGINT AS total_volume,
       sum(path_accidents)::BIGINT AS total_accidents, avg(risk_ratio) AS avg_risk,
       sum(coalesce(risk_ratio, 0) * volume) / total_volume AS weighted_risk
FROM ({ROUTE_RISK_GRAPH_SQL}) HAVING edge_count > 0
"""


def route_risk_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route lines for the risk map, with risk capped at the 95th percentile."""
    return routes.risk_map_lines(_build_route_network(spark, data_dir)).drop("volume")


ROUTE_RISK_MAP_SQL = f"""
SELECT *, least(risk_ratio, risk_cap) / nullif(risk_cap, 0) AS risk_scaled
FROM (SELECT source, target, s_lat, s_lng, e_lat, e_lng, risk_ratio,
             quantile_cont(risk_ratio, 0.95) OVER () AS risk_cap
      FROM ({ROUTE_RISK_GRAPH_SQL}) WHERE {MAP_BOUNDS_FILTER})
"""


def route_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the origin station points for the route risk map."""
    return routes.risk_map_points(route_coordinates(spark, data_dir))


ROUTE_ORIGINS_SQL = f"SELECT DISTINCT source, s_lat, s_lng FROM ({GEOFENCE_ROUTES_SQL})"


def route_graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in/out degree and trip volume of each station in the route network."""
    return routes.route_vertices(top_routes(spark, data_dir))


ROUTE_GRAPH_VERTICES_SQL = f"""
WITH edges AS ({TOP_ROUTES_SQL})
SELECT name, count(*) FILTER (name = source) AS out_degree,
       count(*) FILTER (name = target) AS in_degree,
       sum(if(name = source, volume, 0))::BIGINT AS out_volume,
       sum(if(name = target, volume, 0))::BIGINT AS in_volume
FROM (SELECT *, unnest(list_distinct([source, target])) AS name FROM edges) GROUP BY name
"""
