import math
from collections import Counter

import pytest

from riderisk import schemas
from riderisk.analyses import hotspots, station_graph, streets
from riderisk.queries import graphs
from riderisk.queries.routes import ALL_ROUTE_RISK_SQL, MAP_BOUNDS_FILTER
from riderisk.queries.shared_sql import CRASHES
from riderisk.queries.stations import STATION_STATS_SQL
from tests import brute_force
from tests.support import (
    assert_rows,
    frame,
    make_crashes,
    make_trips,
    fetch_duckdb_rows,
)


@pytest.fixture(scope="module")
def rides(data_dir) -> list[tuple]:
    """Return ``(region, start, end)`` for trips where both station names are non-empty."""
    columns = "region, start_station_name AS a, end_station_name AS b"
    return fetch_duckdb_rows(
        f"SELECT {columns} FROM trips WHERE a <> '' AND b <> ''", data_dir
    )


def between(start, end, **overrides) -> dict:
    return {"start_station_name": start, "end_station_name": end, **overrides}


def test_station_centrality_matches_reference(spark, data_dir, rides):
    weights = Counter((start, end) for region, start, end in rides if region == "NYC")
    expected = brute_force.pagerank(weights, 0.85)
    assert_rows(graphs.station_centrality(spark, data_dir), expected.items())


def test_station_components_match_reference(spark, data_dir, rides):
    components = brute_force.mutual_groups(
        ((region, a), (region, b)) for region, a, b in rides
    )
    expected = [
        (*vertex, min(component)[1], len(component))
        for component in components
        for vertex in component
    ]
    assert_rows(graphs.station_components(spark, data_dir), expected)


def test_station_identities_match_reference(spark, data_dir):
    endpoints = fetch_duckdb_rows(
        """SELECT * FROM (SELECT region, start_station_name AS name, start_station_id FROM trips
                          UNION ALL SELECT region, end_station_name, end_station_id FROM trips)
           WHERE name <> ''""",
        data_dir,
    )
    name_counts = Counter((region, name) for region, name, _ in endpoints)
    edges = {
        ((r, name), (r, "id", station_id) if station_id else (r, name))
        for r, name, station_id in endpoints
    }
    expected = []
    for component in brute_force.weakly_connected_components(edges):
        names = sorted(
            component & name_counts.keys(), key=lambda name: (-name_counts[name], name)
        )
        expected += [
            (*name, name_counts[name], names[0][1], len(names)) for name in names
        ]
    assert_rows(graphs.station_identities(spark, data_dir), expected)


def test_safest_paths_match_reference(spark, data_dir):
    routes = fetch_duckdb_rows(
        f"""SELECT source, target, path_accidents, volume FROM ({ALL_ROUTE_RISK_SQL})
            WHERE {MAP_BOUNDS_FILTER} AND source <> target AND '' NOT IN (source, target)""",
        data_dir,
    )
    departures = Counter()
    for source, _, _, volume in routes:
        departures[source] += volume
    origin = min(departures, key=lambda name: (-departures[name], name))
    paths = brute_force.shortest_paths(
        brute_force.build_adjacency_list(route[:3] for route in routes), origin
    )
    expected = [(name, origin, *cost_and_hops) for name, cost_and_hops in paths.items()]
    assert_rows(graphs.safest_paths(spark, data_dir), expected)


def test_casualty_hotspots_match_reference(spark, data_dir):
    cells = fetch_duckdb_rows(
        f"""SELECT floor(latitude / 0.0015)::BIGINT, floor(longitude / 0.0015)::BIGINT, count(*),
                   sum(points)::BIGINT
            FROM (SELECT *, 3 * ifnull(cyclist_injured::BIGINT, 0)
                            + 10 * ifnull(cyclist_killed::BIGINT, 0) AS points
                  FROM {CRASHES} WHERE points > 0 AND (latitude, longitude) <> (0, 0))
            GROUP BY 1, 2 QUALIFY sum(points) > avg(sum(points)) OVER ()""",
        data_dir,
    )
    hot_cells = {cell[:2]: cell[2:] for cell in cells}
    zones = brute_force.weakly_connected_components(
        (a, b) for a in hot_cells for b in hot_cells if math.dist(a, b) < 2
    )
    expected = [
        (*min(zone), len(zone), *map(sum, zip(*map(hot_cells.get, zone))))
        for zone in zones
    ]
    assert_rows(graphs.casualty_hotspots(spark, data_dir), expected)


def test_street_route_lengths_and_segment_risk_match_reference(spark, data_dir, rides):
    nodes = fetch_duckdb_rows("SELECT node_id, lat, lng FROM street_nodes", data_dir)
    stations = fetch_duckdb_rows(
        f"SELECT * FROM ({STATION_STATS_SQL}) WHERE lat + lng NOT NULL", data_dir
    )
    node_by_station = {
        name: brute_force.nearest(lat, lng, nodes, 500)
        for name, lat, lng, _ in stations
    }
    volumes = Counter((a, b) for region, a, b in rides if region == "NYC")
    routes = [
        (a, b, volume, node_by_station.get(a), node_by_station.get(b))
        for (a, b), volume in volumes.items()
    ]
    routes = [route for route in routes if None not in route]
    segments = fetch_duckdb_rows(
        """SELECT segment_id, from_node, to_node, length_m, count(collision_id)
           FROM street_segments
           LEFT JOIN street_nodes a ON a.node_id = from_node
           LEFT JOIN street_nodes b ON b.node_id = to_node
           LEFT JOIN collisions_all
             ON latitude BETWEEN least(a.lat, b.lat) AND greatest(a.lat, b.lat) + 0 * a.lat * b.lat
            AND longitude BETWEEN least(a.lng, b.lng) AND greatest(a.lng, b.lng)
           GROUP BY ALL""",
        data_dir,
    )
    edges = [
        (n, *endpoints, m)
        for n, a, b, m, _ in segments
        if m > 0
        for endpoints in ((a, b), (b, a))
    ]
    costs, loads = brute_force.route_journeys(
        edges, [(a, b, n) for _, _, n, a, b in routes]
    )

    expected_lengths = [(*route, costs[route[3:]]) for route in routes]
    assert_rows(graphs.street_route_lengths(spark, data_dir), expected_lengths)
    expected_risks = [
        (
            n,
            metres,
            loads[n],
            crashes,
            1e6 * crashes / (loads[n] * metres) if loads[n] else None,
        )
        for n, _, _, metres, crashes in segments
    ]
    assert_rows(graphs.street_segment_risk(spark, data_dir), expected_risks)


def test_station_components_are_per_region_and_exclude_unnamed_stations(spark):
    trip_rows = [
        between("A", "B"),
        between("B", "A", region="JC"),
        between("B", ""),
        between("", "A"),
    ]
    trip_rows += [between("C", "D"), between("D", "C"), between("D", None)]
    assert_rows(
        station_graph.station_components(make_trips(spark, trip_rows)),
        [(region, name, name, 1) for region in ("NYC", "JC") for name in "AB"]
        + [("NYC", "C", "C", 2), ("NYC", "D", "C", 2)],
    )


def test_station_identities_link_names_transitively_by_non_empty_ids(spark):
    name_id_pairs = [
        ("Old", "1"),
        ("Mid", "1"),
        ("Mid", "2"),
        ("New", "2"),
        ("New", None),
        ("X", ""),
    ]
    name_id_pairs += [("Y", ""), ("", "1"), ("", "3"), ("Z", "3")]
    trips = make_trips(
        spark,
        [
            between(name, None, start_station_id=station_id)
            for name, station_id in name_id_pairs
        ],
    )
    assert_rows(
        station_graph.station_identities(trips).drop("region"),
        [("Old", 1, "Mid", 3), ("Mid", 2, "Mid", 3), ("New", 2, "Mid", 3)]
        + [(name, 1, name, 1) for name in "XYZ"],
    )


def test_safest_paths_prefer_detour_with_fewer_crashes(spark):
    coords = {
        "A": (40.70, -74.0),
        "B": (40.72, -73.98),
        "C": (40.70, -73.98),
        "Far": (41.5, -74.0),
    }
    coord_columns = ("start_lat", "start_lng", "end_lat", "end_lng")
    pairs = [("A", "B"), ("A", "C"), ("C", "B"), ("B", "Far")]
    trips = make_trips(
        spark,
        [
            between(a, b, **dict(zip(coord_columns, coords[a] + coords[b])))
            for a, b in pairs
        ],
    )
    crashes = make_crashes(spark, [{"latitude": 40.71, "longitude": -73.99}])
    assert_rows(
        station_graph.safest_paths(trips, crashes),
        [("A", "A", 0, 0), ("B", "A", 0, 2), ("C", "A", 0, 1)],
    )


def test_hotspots_merge_diagonally_adjacent_cells(spark):
    def make_crash(row, column, injured):
        position = {
            "latitude": (row + 0.5) * 0.0015,
            "longitude": (column + 0.5) * 0.0015,
        }
        return {**position, "cyclist_injured": injured, "cyclist_killed": None}

    crashes = [
        make_crash(10, -5, 4),
        make_crash(11, -6, 4),
        make_crash(11, -6, 0),
        make_crash(12, -6, 1),
    ]
    crashes += [
        make_crash(13, -6, 4),
        {"latitude": 0.0, "longitude": 0.0, "cyclist_killed": 9},
    ]
    zones = hotspots.casualty_hotspots(make_crashes(spark, crashes))
    assert_rows(zones, [(10, -5, 2, 2, 24), (13, -6, 1, 1, 12)])


def test_street_routing_handles_zero_length_segments_and_unknown_nodes(spark):
    nodes = frame(
        spark,
        schemas.TABLE_SCHEMAS["street_nodes"],
        [(1, 40.75, -73.99), (2, 40.76, -73.98)],
    )
    segment_rows = [(10, 1, 2, 0), (11, 1, 3, 400), (12, 2, 3, 600), (13, 1, 2, 2000)]
    segments = frame(spark, schemas.TABLE_SCHEMAS["street_segments"], segment_rows)
    return_trip = between("B", "A", start_lat=40.76, start_lng=-73.98)
    trips = make_trips(
        spark,
        [between("A", "B"), return_trip, between("A", "A"), between("A", "Nowhere")],
    )
    assert_rows(
        streets.street_segment_risk(trips, make_crashes(spark, [{}]), nodes, segments),
        [
            (10, 0, 0, 1, None),
            (11, 400, 2, 0, 0.0),
            (12, 600, 2, 0, 0.0),
            (13, 2000, 0, 1, None),
        ],
    )
    assert_rows(
        streets.street_route_lengths(trips, nodes, segments),
        [("A", "B", 1, 1, 2, 1000), ("B", "A", 1, 2, 1, 1000), ("A", "A", 1, 1, 1, 0)],
    )


def test_centrality_counts_repeated_trips_and_self_loops_but_excludes_unnamed_stations(
    spark,
):
    pairs = [("A", "B"), ("A", "B"), ("A", "A"), ("a", "A"), ("B", ""), (None, "C")]
    centrality = station_graph.station_centrality(
        make_trips(spark, [between(*pair) for pair in pairs])
    )
    expected = brute_force.pagerank({("A", "B"): 2, ("A", "A"): 1, ("a", "A"): 1}, 0.85)
    assert_rows(centrality, expected.items())
