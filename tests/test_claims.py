from datetime import timedelta

import pytest

from riderisk.analyses.claims import crash_trip_exposure
from riderisk.settings import BROADCAST_BYTES, ROWS_PER_TASK
from tests.support import NOON, assert_rows, make_crashes, make_trips

TICK = timedelta(microseconds=1)
YEARS = timedelta(days=2000)


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES.default, -1])
def test_trip_time_ranges_and_bounding_boxes_are_inclusive(
    spark, set_limit, broadcast_bytes
):
    set_limit(BROADCAST_BYTES, broadcast_bytes)
    set_limit(ROWS_PER_TASK, 1)
    matching_trips = [
        {},
        {},
        {"ended_at": NOON},
        {"started_at": NOON - YEARS, "ended_at": NOON + YEARS},
    ]
    matching_trips += [
        {"start_lat": 41.0, "start_lng": -75.0, "end_lat": 0.0, "end_lng": 0.0}
    ]
    location_mismatches = [{"end_lng": None}, {"start_lat": 40.750001}]
    time_mismatches = [
        {"started_at": NOON + TICK},
        {"started_at": NOON - YEARS, "ended_at": NOON - TICK},
    ]
    time_mismatches += [
        {"ended_at": None},
        {"started_at": NOON + YEARS, "ended_at": NOON - YEARS},
    ]
    injury_crash = {"collision_id": 1, "cyclist_injured": 2, "cyclist_killed": None}
    incomplete_crashes = [
        {"cyclist_killed": 1, column: None} for column in ("crash_second", "latitude")
    ]
    crashes = [
        injury_crash,
        injury_crash,
        {"cyclist_killed": 1, "crash_second": 86_399},
        {},
        *incomplete_crashes,
    ]
    exposure_df = crash_trip_exposure(
        make_trips(spark, matching_trips + location_mismatches + time_mismatches),
        make_crashes(spark, crashes),
    )
    end_of_day = NOON + timedelta(hours=12, seconds=-1)
    assert_rows(exposure_df, [(1, NOON, 70_000, 7, 5), (3, end_of_day, 500_000, 1, 1)])
