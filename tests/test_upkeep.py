"""Tests for rerunning the maintenance jobs over all days or only the latest."""

from datetime import date

import pytest

from roadtally.functions.clock import HOUR
from roadtally.plans.ingest.jobs import clean_and_resummarise, deduplicate_readings
from roadtally.sources.snapshots import SnapshotTable
from tests.building import at, make_df, write_tables
from tests.comparing import assert_matches_definition, assert_rows_equal


def test_cleaning_routes_every_usable_reading_to_clean_or_quarantine_table(
    spark, tmp_path, out_dir
):
    raw_readings = [(" CAFE\u0301", 5)] * 2500 + [
        ("caf\u00e9", 999),
        ("caf\u00e9", None),
        ("TWIN", 5),
        (None, 5),
    ]
    data_dir = write_tables(
        tmp_path / "archive",
        sensor_readings=[
            (at("07:00"), name, "traffic", value) for name, value in raw_readings
        ]
        + [(at("08:00") + step * HOUR, "twin", "traffic", 3) for step in range(10)],
        sensor_sites=[(name, None, None) for name in ("caf\u00e9", "twin", "Twin")],
    )
    assert_matches_definition(
        clean_and_resummarise,
        clean_and_resummarise(spark, data_dir, out_dir=out_dir),
        data_dir,
    )
    clean_df, quarantined_df = (
        SnapshotTable(spark, f"{out_dir}/{name}_readings").read()
        for name in ("clean", "quarantined")
    )
    assert_rows_equal(
        clean_df.select("location", "value"), [("caf\u00e9", 5), ("TWIN", 5)]
    )
    assert_rows_equal(
        quarantined_df.groupBy("check").count(),
        [("copies", 2499), ("bad_values", 2), ("frozen", 10)],
    )
