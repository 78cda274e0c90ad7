"""Synthetic edge-case tables: boundaries, ties, nulls, duplicates, extreme values and a skewed location key."""

import random
from datetime import datetime
from pathlib import Path

from roadtally.functions.clock import DAY, HOUR, MICROSECOND, MINUTE, SECOND
from tests.building import at, make_message_body, write_tables

# The last two sort differently by code point than by UTF-16 code unit.
NAMES = [
    "hot",
    "HOT",
    "hot ",
    "",
    "caf\u00e9",
    "cafe\u0301",
    'St. "A", b/c\\d',
    "x" * 300,
    "\uff5e",
    "\U0001f6a6",
]
NAMES += [f"site_{number}" for number in range(4)]
ZONES = [
    "Europe/Berlin",
    "Asia/Kathmandu",
    None,
    "local time",
    "PST",
    "+02:00",
    "europe/london",
]
ZONES += ["Africa/Monrovia", "EST"]
VALUES = [None, -1, 0, 999, 2**31 - 1, -(2**31)]
RESET_CLOCK_TIMESTAMPS = [
    at("1970-01-01"),
    at("1969-12-31T23:59:59.999999"),
    at("1969-07-20T20:17"),
    at("2000-01-01T00:00:05"),
]
OUT_OF_RANGE_TIMESTAMPS = [b"0001-01-01T00:00:00+01:00", b"9999-12-31T23:59:59-01:00"]
MALFORMED_BODIES = [
    None,
    b"",
    b"{}",
    b"[]",
    b"modem ready",
    b"\x80\xfe",
    b'{"timestamp": "2025-04',
    b'{"value": 1}',
]


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    """Write all five tables with generated edge-case data."""
    rng = random.Random(seed)
    sites = [
        (name, ["north", "north", "south", None][index % 4], ZONES[index % 9])
        for index, name in enumerate(NAMES)
    ]
    return write_tables(
        folder,
        sensor_messages=_generate_messages(rng),
        sensor_readings=_readings(rng),
        sensor_sites=[*sites[:-1], ("never_reports", "north", "UTC")],
        realtime_traffic_summary=_generate_five_minute_log(rng),
        hourly_traffic_summary=_generate_hourly_log(rng),
    )


def write_out_of_range_topic(folder: Path) -> str:
    """Write a topic spanning several hours that mixes valid readings with timestamps outside years 1 to 9999."""
    valid_body = make_message_body("07:00", 60, "hot")
    invalid_bodies = [
        valid_body.replace(b"2025-04-02T07:00:00", timestamp)
        for timestamp in OUT_OF_RANGE_TIMESTAMPS
    ]
    bodies_by_hour = [
        [valid_body, invalid_bodies[0]],
        [invalid_bodies[1], make_message_body("07:00", 9, "HOT")],
        [valid_body],
        [valid_body, *invalid_bodies],
    ]
    messages = [
        (at("07:00") + hour * HOUR, body)
        for hour, bodies in enumerate(bodies_by_hour)
        for body in bodies * 3
    ]
    return write_tables(
        folder,
        sensor_messages=[
            (index, 0, *message) for index, message in enumerate(messages)
        ],
        hourly_traffic_summary=[
            (at("00:00") + hour * HOUR, at("01:00") + hour * HOUR, "hot", 5.0, 0)
            for hour in range(24)
        ],
    )


def _random_location(rng: random.Random) -> str | None:
    return "hot" if rng.random() < 0.35 else rng.choice([*NAMES, None])


def _random_value(rng: random.Random) -> int | None:
    return rng.choice(VALUES) if rng.random() < 0.08 else rng.randint(48, 56)


def _random_sensor_type(rng: random.Random) -> str | None:
    return (
        "traffic"
        if rng.random() < 0.9
        else rng.choice(["Traffic", "traffic ", "speed", None])
    )


def _add_jitter(rng: random.Random, timestamp: datetime) -> datetime:
    return timestamp + rng.choice(
        [0 * SECOND] * 3 + [MICROSECOND, -MICROSECOND, rng.randrange(300) * SECOND]
    )


def _with_duplicates(rng: random.Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _generate_messages(rng: random.Random) -> list[tuple]:
    """Generate messages for five arrival hours around midnight, with a gap and one hour of only malformed bodies."""
    messages = [(at("00:30"), body) for body in MALFORMED_BODIES]
    for hour in (
        at("2025-04-01T22:00"),
        at("2025-04-01T23:00"),
        at("02:00"),
        at("04:00"),
    ):
        messages += [
            (hour, make_message_body(event_time, _random_value(rng), "hot"))
            for event_time in RESET_CLOCK_TIMESTAMPS
        ]
        for _ in range(150):
            arrival_time = hour + rng.randrange(12) * 5 * MINUTE
            delay = rng.choice([0, 0, 0, -5, 5, 10, 15, 125, 190, 1440, 1800]) * MINUTE
            event_time = _add_jitter(rng, arrival_time - delay)
            messages.append(
                (
                    arrival_time,
                    make_message_body(
                        event_time,
                        _random_value(rng),
                        _random_location(rng),
                        _random_sensor_type(rng),
                    ),
                )
            )
    messages.append(
        (
            at("2025-04-01T22:00"),
            make_message_body("2025-04-01T22:00", None, "falls_silent"),
        )
    )
    return [
        (index, index % 3, arrival_time, body)
        for index, (arrival_time, body) in enumerate(_with_duplicates(rng, messages))
    ]


def _readings(rng: random.Random) -> list[tuple]:
    """Generate three days of readings around a DST transition, with a sensor stuck on one value across midnight."""
    timestamps = [
        _add_jitter(rng, at("2025-03-29") + rng.randrange(3 * 288) * 5 * MINUTE)
        for _ in range(2500)
    ]
    timestamps += RESET_CLOCK_TIMESTAMPS * 12 + [None] * 9
    rows = [
        (timestamp, _random_location(rng), _random_sensor_type(rng), _random_value(rng))
        for timestamp in timestamps
    ]
    rows += [
        (at("2025-03-29T23:58") + step * 7 * SECOND, "hot", "traffic", 42)
        for step in range(120)
    ]
    for start, count, value in (("01:00", 9, 5), ("02:00", 10, 6), ("04:09", 11, 5)):
        rows += [
            (at(start) + step * MINUTE, "frozen", "traffic", value)
            for step in range(count)
        ]
    return _with_duplicates(rng, rows)


def _generate_versions(
    rng: random.Random, start: datetime, location: str | None, width, measures
) -> list[tuple]:
    batch_ids = rng.sample(
        [-1, 0, 1, 2, 65_535, 65_536, 70_000, 2**40], rng.randint(1, 4)
    )
    end = start + (width if rng.random() < 0.97 else width + MICROSECOND)
    return [(start, end, location, *measures(), batch_id) for batch_id in batch_ids]


def _generate_five_minute_log(rng: random.Random) -> list[tuple]:
    def random_measures() -> tuple:
        if rng.random() < 0.15:
            return rng.choice(
                [
                    (None, None, None, 0),
                    (None, 9, 1, 4),
                    (5.0, 1, 9, 0),
                    (-1.0, None, -1, -2),
                ]
            )
        return rng.choice([79.99, 80.0, 80.0, 95.5, 101.25]), 120, 20, rng.randint(1, 6)

    rows = []
    for index, location in enumerate([*NAMES, None]):
        for step in range(84):
            if rng.random() < (0.95, 0.6, 0.2, 0.04)[index % 4] and step not in (
                30,
                31,
            ):
                start = at("2025-04-01T18:00") + step * 5 * MINUTE
                start = _add_jitter(rng, start) if rng.random() < 0.2 else start
                rows += _generate_versions(
                    rng, start, location, 5 * MINUTE, random_measures
                )
    return _with_duplicates(rng, rows)


def _generate_hourly_log(rng: random.Random) -> list[tuple]:
    def random_measures() -> tuple:
        return (
            (
                rng.choice([None, 0.0, -3.0, 20.0, 20.0, 400.0])
                if rng.random() < 0.15
                else rng.uniform(10, 50)
            ),
        )

    rows = []
    for index, location in enumerate([*NAMES, None]):
        for step in range(9 * 24):
            if rng.random() < (0.98, 0.98, 0.8, 0.98, 0.1)[index % 5] and step not in (
                100,
                101,
            ):
                start = at("01:00") - 9 * DAY + step * HOUR
                start = start + 30 * MINUTE if rng.random() < 0.02 else start
                rows += _generate_versions(
                    rng,
                    start,
                    location,
                    HOUR,
                    (lambda: (33.1,)) if location == "HOT" else random_measures,
                )
    return _with_duplicates(rng, rows)
