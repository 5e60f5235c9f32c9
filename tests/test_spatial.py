"""Tests that grid-based spatial joins match a brute-force comparison of all pairs."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riderisk.operators.box_counts import count_in_boxes
from riderisk.operators.joins import lookup_join
from riderisk.operators.spatial import (
    with_nearest_place,
    join_points_to_boxes,
    join_nearby_places,
)
from riderisk.settings import BROADCAST_BYTES, ROWS_PER_TASK
from riderisk.storage.tables import Table
from tests import brute_force
from tests.support import assert_rows, frame

POINTS_SCHEMA = "point int, latitude double, longitude double"
PLACES_SCHEMA = "place int, lat double, lng double"
BOXES_SCHEMA = "box int, min_lat double, max_lat double, min_lng double, max_lng double"

EDGE_CASE_POSITIONS = [
    (0.0, 0.0),
    (-0.0, -0.0),
    (40.71, 73.99),
    (1e300, -1e300),
    (None, -74.0),
]

parametrize_join_strategy = pytest.mark.parametrize(
    "broadcast_bytes", [BROADCAST_BYTES.default, -1]
)


def make_positions(
    count: int, seed: int, extra_positions: list = EDGE_CASE_POSITIONS
) -> list[tuple]:
    """Generate positions on a coarse grid so that many coincide or lie exactly on a boundary."""
    randrange = random.Random(seed).randrange
    grid_positions = [
        (40.7 + randrange(40) / 2000, -74 + randrange(40) / 2000) for _ in range(count)
    ]
    return [
        (i, *position) for i, position in enumerate(grid_positions + extra_positions)
    ]


def make_boxes(count: int) -> list[tuple]:
    corners = [
        position[1:] for position in make_positions(count, 3) if None not in position
    ]
    pairs = [*zip(corners, corners[::-1]), *zip(corners[-9:], corners[-9:])]
    pairs += [
        ((40.71, -73.99), (40.71 - side, -73.99 - side))
        for side in (0.04, 0.3, 2.5, 30)
    ]
    boxes = [(*sorted([a[0], b[0]]), *sorted([a[1], b[1]])) for a, b in pairs]
    boxes += [(None, 41.0, -75.0, -73.0), (40.0, 41.0, -75.0, None)]
    return [(box_id, *box) for box_id, box in enumerate(boxes)]


def brute_force_box_join(points: list[tuple], boxes: list[tuple]) -> list[tuple]:
    return [
        (point, box)
        for point, lat, lng in points
        for box, south, north, west, east in boxes
        if None not in (lat, lng, south, east)
        and south <= lat <= north
        and west <= lng <= east
    ]


@parametrize_join_strategy
def test_join_nearby_places(spark, set_limit, broadcast_bytes):
    set_limit(BROADCAST_BYTES, broadcast_bytes)
    points = make_positions(300, 1)
    places = make_positions(40, 2)
    buffer_deg = 0.0015
    boxes = [
        (place, lat - buffer_deg, lat + buffer_deg, lng - buffer_deg, lng + buffer_deg)
        for place, lat, lng in places
        if lat is not None
    ]
    actual = join_nearby_places(
        frame(spark, POINTS_SCHEMA, points),
        Table(frame(spark, PLACES_SCHEMA, places)),
        buffer_deg,
    )
    assert_rows(actual.select("point", "place"), brute_force_box_join(points, boxes))


def test_join_points_to_boxes_of_any_size(spark):
    points = make_positions(200, 1)
    boxes = make_boxes(40)
    actual = join_points_to_boxes(
        frame(spark, POINTS_SCHEMA, points),
        frame(spark, BOXES_SCHEMA, boxes),
        len(boxes),
    )
    assert_rows(actual.select("point", "box"), brute_force_box_join(points, boxes))


@pytest.mark.parametrize("rows_per_task", [ROWS_PER_TASK.default, 8_000, 400])
def test_count_in_boxes(spark, set_limit, rows_per_task):
    set_limit(ROWS_PER_TASK, rows_per_task)
    collinear_points = [(40.71, -74 + step / 10_000) for step in range(200)]
    points = make_positions(
        600, 1, EDGE_CASE_POSITIONS + collinear_points + [(40.71, -73.99)] * 400
    )
    boxes = make_boxes(300)
    counts = Counter(box for _, box in brute_force_box_join(points, boxes))
    actual = count_in_boxes(
        Table(frame(spark, BOXES_SCHEMA, boxes)),
        frame(spark, POINTS_SCHEMA, points),
        "n",
    )
    assert_rows(actual, [(box[0], counts[box[0]]) for box in boxes])


def test_count_in_boxes_treats_signed_zeros_as_equal_on_grid_boundary(spark, set_limit):
    set_limit(ROWS_PER_TASK, 32)
    values = [-1.0, -0.0, 0.0, 1.0, 2.0]
    points = [(0, lat, lng) for lat in values for lng in values]
    boxes = [
        (0, -1.0, -0.0, -1.0, -0.0),
        (1, 0.0, -0.0, 0.0, -0.0),
        (2, -0.0, 2.0, -1.0, 2.0),
    ]
    actual = count_in_boxes(
        Table(frame(spark, BOXES_SCHEMA, boxes)),
        frame(spark, POINTS_SCHEMA, points),
        "n",
    )
    assert_rows(actual, [(0, 9), (1, 4), (2, 20)])


def test_count_in_boxes_without_points(spark):
    boxes = Table(frame(spark, BOXES_SCHEMA, [(7, 0.0, 1.0, 0.0, 1.0)]))
    assert_rows(count_in_boxes(boxes, frame(spark, POINTS_SCHEMA, []), "n"), [(7, 0)])


@parametrize_join_strategy
def test_nearest_place_handles_antimeridian_pole_and_ties(
    spark, set_limit, broadcast_bytes
):
    set_limit(BROADCAST_BYTES, broadcast_bytes)
    jitter = random.Random(5).random
    points = [
        (n, lat + jitter() / 1e4, lng) for n, lat, lng in make_positions(200, 1, [])
    ]
    points += [(-1, 10.0, 179.9999), (-2, 89.9996, 10.0), (-3, 0.0, 0.0)]
    places = [
        (n, lat, lng + jitter() / 1e4) for n, lat, lng in make_positions(30, 2, [])
    ]
    places += [
        (90, 10.0, -179.9999),
        (91, 89.9996, -170.0),
        (93, 0.0, 0.0),
        (92, 0.0, 0.0),
    ]
    expected = [
        (*point, brute_force.nearest(*point[1:], places, 150)) for point in points
    ]
    assert [row[3] for row in expected[-3:]] == [90, 91, 92]

    places_table = Table(frame(spark, PLACES_SCHEMA, [*places, (99, None, 0.0)]))
    actual = with_nearest_place(
        frame(spark, POINTS_SCHEMA, points), places_table, "place", 150
    )
    assert_rows(actual, [row for row in expected if row[3] is not None])


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_join_matches_unsalted_join(spark, set_limit, how):
    set_limit(ROWS_PER_TASK, 10)
    facts = spark.range(0, 60, numPartitions=6).selectExpr(
        "IF(id < 40, 1, nullif(id, 59)) AS key"
    )
    lookup = frame(
        spark, "key long, label string", [(1, "hot"), (45, "cold"), (None, "null")]
    )
    salted = lookup_join(facts, lookup, ["key"], how, lookup_bytes=1 << 40)
    assert_rows(salted, facts.join(lookup, "key", how).collect())


def test_salted_lookup_join_spreads_hot_key_across_partitions(
    spark, set_conf, set_limit
):
    set_limit(ROWS_PER_TASK, 50)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    facts = spark.range(0, 3200, numPartitions=1).selectExpr(
        "id", "least(id, 0) AS key"
    )
    joined = lookup_join(
        facts, spark.range(2).toDF("key"), ["key"], "left", lookup_bytes=1 << 40
    )
    max_partition_rows = (
        joined.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_rows <= 3200 / 3
