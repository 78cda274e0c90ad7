"""Tests for detecting sensors with unlisted location names or faulty clocks."""

from roadtally import schemas
from roadtally.functions.clock import MICROSECOND, MINUTE, SECOND
from roadtally.operators import sensor_faults
from tests.building import at, make_df
from tests.comparing import assert_rows_equal


def test_unlisted_location_resolves_to_site_only_when_match_is_unique(spark):
    cafe = "caf\u00e9"
    sites = make_df(
        spark,
        [(name, None, None) for name in (cafe, "gate", "twin", "Twin")],
        schemas.SITES,
    )
    expected_matches = {
        "GATE": "gate",
        " gate  ": "gate",
        "CAFE\u0301": cafe,
        "cafe": None,
        "TWIN": None,
        "": None,
    }
    readings = make_df(
        spark,
        [(at("07:00"), name, "traffic", 1) for name in (*expected_matches, "gate")],
        schemas.READINGS,
    )
    assert_rows_equal(
        sensor_faults.find_unlisted_locations(readings, sites).select(
            "location", "listed_as"
        ),
        expected_matches.items(),
    )


def test_detects_clock_faults_at_threshold_boundaries(spark):
    now = at("07:00:00.5")
    times_by_location = {
        "tolerable": [now + MINUTE],
        "fast": [now + MINUTE + MICROSECOND, now],
        "reset": [at("2000-01-01T00:00:05.1"), now],
        "coarse": [at("06:00") + step * SECOND for step in range(10)],
        "by_chance": [at("06:00") + step * SECOND for step in range(9)],
    }
    rows = [
        (now, time, location, "traffic")
        for location, times in times_by_location.items()
        for time in times
    ]
    readings = make_df(
        spark,
        rows,
        "arrived_at TIMESTAMP, timestamp TIMESTAMP, location STRING, sensor_type STRING",
    )
    assert_rows_equal(
        sensor_faults.detect_clock_faults(readings).drop("max_lead_us"),
        [
            ("fast", "runs_fast", 1, 2),
            ("reset", "falls_back", 1, 2),
            ("coarse", "whole_seconds", 10, 10),
        ],
    )
