"""Tests for decoding and encoding message bodies. All bodies, including the corrupted ones, are synthetic."""

import json
import random
import re
from contextlib import suppress
from datetime import UTC, datetime

from roadtally import schemas
from roadtally.functions.clock import EPOCH, HOUR, SECOND, to_utc
from roadtally.operators.codec import decode, encode
from roadtally.sources.tables import read_messages, read_readings
from tests.building import at, make_message_body, make_df
from tests.comparing import assert_rows_equal, get_physical_plan, collect_rows

NULL_READING = (None, None, None, None)
# Python's ISO-8601 parser also accepts any separator, fractional hours or minutes, and offsets with seconds.
ISO_TIMESTAMP_PATTERN = r"[\dW-]{7,10}[T ](\d\d(:?\d\d){0,2}|\d\d(:?\d\d){2}[.,]\d+)(Z|[+-]\d\d(:?[0-5]\d)?)?"

MALFORMED_BODIES = [
    None,
    b"",
    b"   ",
    b"null",
    b"17",
    b'"text"',
    b"modem ready, retry 2",
    b'[{"value": 1}]',
    b'{"value": 1, "location": "a',
    b'{"value": 1, "location": "a"',
    b'{"value": 1,}',
    b'{"value": 1} and more',
    b'{"value": 1}}',
    b'{"value": 1}]',
    b'{"value": 1}]}',
    b'{"value": 1}{"value": 2}',
    b'{"value": 1},{"value": 2}',
    b'{"value": 1}, "location": "a"',
    b'{"value": 1}],"x":[1',
    b'{"value": 1}],"complete":true}',
    b'{"value": 1},{"seal":true}]}',
    b'{"value": 1},{"se\\u0061l":true}',
    b'{"value": 1, 2: 3}',
    b'{"value": 1, "other": 1.5.5}',
    b'{"value": 1, "other": +1}',
    b"{'value': 1}",
    b'{"value": 01}',
    b'{"value": 1, "other": NaN}',
    b'{"value": 1, "location": "a\\x"}',
    b'{"value": 1, "location": "a\\x}',
    make_message_body("07:00", 1).replace(b'"a"', b'"a\tb"'),
    make_message_body("07:00", 1).replace(b'"a"', b'"\xff"'),
    make_message_body("07:00", 1) + b"}",
]

TIMESTAMP_CASES = {
    '"2025-04-02T07:05:09.123456"': at("07:05:09.123456"),
    '"2025-04-02T07:05:09.1234569"': at("07:05:09.123456"),
    '"2025-04-02T07:05:09.5Z"': at("07:05:09.5"),
    '"2025-04-02T09:05:09+02:00"': at("07:05:09"),
    '"2025-04-02T03:35:09-0330"': at("07:05:09"),
    '"2025-04-02 07:05:09"': at("07:05:09"),
    '"2025-04-02T07:05"': at("07:05"),
    '"2025-04-02T08:05+01"': at("07:05"),
    '"2025-03-09T02:30:00"': at("2025-03-09T02:30"),
    '"20250402T010000Z"': at("01:00"),
    '"20250402T0305+0200"': at("01:05"),
    '"2025-04-02T01:00:00,5"': at("01:00:00.5"),
    '"2025-04-02T07"': at("07:00"),
    '"2025-092T07:05:09"': at("07:05:09"),
    '"2025092T0905+02"': at("07:05"),
    '"2024-366T00:00"': at("2024-12-31T00:00"),
    '"2025-W14-3T07:05:09Z"': at("07:05:09"),
    '"2025W011T00"': at("2024-12-30T00:00"),
    '"2020-W53-7T00:00"': at("2021-01-03T00:00"),
    '"2025-366T00:00"': None,
    '"2025-000T00:00"': None,
    '"2025-W53-1T00:00"': None,
    '"2025-W00-7T00:00"': None,
    '"2025-W14-8T00:00"': None,
    '"2025-W143T00:00"': None,
    '"2025-0402T07:05:09"': None,
    '"2025-04-02T07:0509"': None,
    "1743577509": at("07:05:09"),
    "-1": EPOCH - SECOND,
    '"1743577509"': None,
    "1743577509.0": None,
    "1743577509000000": None,
    '"2025"': None,
    '"2025-04-02"': None,
    '"07:05:09"': None,
    '"2025-02-30T07:05:09"': None,
    '"2025-04-02T25:05:09"': None,
    '"0000-00-00T00:00:00"': None,
    '"2025-04-02T07:05:09 PST"': None,
    '"now"': None,
    '""': None,
    "true": None,
    "null": None,
    '{"a": 1}': None,
}

VALUE_CASES = {
    "0": 0,
    "-1": -1,
    "2147483647": 2**31 - 1,
    "-2147483648": -(2**31),
    "2147483648": None,
    "99999999999999999999999": None,
    "60.5": None,
    "60.0": None,
    "6e1": None,
    '"60"': None,
    "true": None,
    "null": None,
    "[60]": None,
    '"60~"': None,
    '{"a":1,"a":2}': None,
    "1" * 1200: None,
}

NAME_CASES = {
    '"~"': "~",
    '"17~"': "17~",
    '"a\\nb\\\\"': "a\nb\\",
    f'"{"x" * 50_000}"': "x" * 50_000,
    "-1.50e3": "-1.50e3",
    '{"a":1}': None,
    '["traffic"]': None,
    "true": None,
}


def decode_bodies(spark, bodies):
    rows = collect_rows(
        decode(make_df(spark, enumerate(bodies), "position INT, value BINARY"))
    )
    return [row[1:] for row in sorted(rows)]


def make_raw_body(timestamp='"2025-04-02T07:00:00"', value="5"):
    return f'{{"timestamp": {timestamp}, "location": "a", "sensor_type": "traffic", "value": {value}}}'.encode()


class RawFloatLiteral(str):
    """The original text of a JSON number with a fraction or an exponent."""


def calendar_date(ordinal):
    """Convert an ordinal date (year and day of year), which Python's ISO parser does not support, to a calendar date."""
    day = datetime.strptime(ordinal[1] + ordinal[2], "%Y%j").date()
    return day.isoformat() if day.year == int(ordinal[1]) else "beyond the year"


def reference_decode(body):
    """Decode one message body with Python's JSON parser, as a reference implementation of `decode`."""
    try:
        fields = json.loads(
            body.decode(), parse_constant=int, parse_float=RawFloatLiteral
        )
    except (AttributeError, ValueError):
        return NULL_READING
    if not isinstance(fields, dict):
        return NULL_READING
    raw_timestamp, location, sensor_type, value = map(
        fields.get, schemas.READINGS.names
    )
    timestamp = None
    if type(raw_timestamp) is int:
        timestamp = datetime.fromtimestamp(raw_timestamp, UTC)
    elif type(raw_timestamp) is str and re.fullmatch(
        ISO_TIMESTAMP_PATTERN, raw_timestamp
    ):
        with suppress(ValueError):
            parsed = datetime.fromisoformat(
                re.sub(r"^(\d{4})-?(\d{3})(?=[T ])", calendar_date, raw_timestamp)
            )
            timestamp = (
                to_utc(parsed)
                if abs(parsed.utcoffset() or 0 * HOUR) <= 18 * HOUR
                else None
            )
    string_fields = [
        str(field) if type(field) in (str, int, RawFloatLiteral) else None
        for field in (location, sensor_type)
    ]
    return (
        timestamp,
        *string_fields,
        value if type(value) is int and -(2**31) <= value < 2**31 else None,
    )


def test_malformed_bodies_decode_to_all_nulls(spark):
    actual = decode_bodies(spark, MALFORMED_BODIES)
    assert dict(zip(MALFORMED_BODIES, actual, strict=True)) == dict.fromkeys(
        MALFORMED_BODIES, NULL_READING
    )


def test_invalid_timestamp_is_null_and_other_fields_are_preserved(spark):
    actual = decode_bodies(
        spark, [make_raw_body(timestamp=text) for text in TIMESTAMP_CASES]
    )
    expected = {
        text: (timestamp, "a", "traffic", 5)
        for text, timestamp in TIMESTAMP_CASES.items()
    }
    assert dict(zip(TIMESTAMP_CASES, actual, strict=True)) == expected


def test_value_accepts_only_32_bit_json_integers(spark):
    actual = decode_bodies(spark, [make_raw_body(value=text) for text in VALUE_CASES])
    assert dict(zip(VALUE_CASES, actual, strict=True)) == {
        text: (at("07:00"), "a", "traffic", n) for text, n in VALUE_CASES.items()
    }


def test_location_and_sensor_type_accept_only_strings_and_numbers(spark):
    actual = decode_bodies(
        spark,
        [
            f'{{"location": {text}, "sensor_type":{text} , "value": 5}}'.encode()
            for text in NAME_CASES
        ],
    )
    assert actual == [(None, name, name, 5) for name in NAME_CASES.values()]


def test_fields_use_last_exactly_matching_top_level_key(spark):
    cases = {
        b'{"value": 1, "value": 2}': (None, None, None, 2),
        b'{"value": 1, "value": "two"}': NULL_READING,
        b'{"location": "a", "location": null}': NULL_READING,
        b'{"Value": 1, "battery": {"value": 2}, "malformed": "x", "complete": false}': NULL_READING,
        b'\n{ "v\\u0061lue"\t:3 ,"location" : 17}\r\n': (None, "17", None, 3),
        b'{"location": " E\\u0301 \\"x\\"\\/ ", "sensor_type": ""}': (
            None,
            ' E\u0301 "x"/ ',
            "",
            None,
        ),
    }
    assert dict(zip(cases, decode_bodies(spark, cases), strict=True)) == cases


def test_decoding_fuzzed_bodies_matches_reference(spark):
    rng = random.Random(1)
    valid_bodies = [
        make_message_body("07:05:09.120000", 73, "gate 7"),
        make_message_body("07:05", 0).replace(b" ", b""),
    ]
    valid_bodies.append(make_raw_body('"2025-04-02T09:05:09+02:00"'))
    fuzzed_bodies = []
    for _ in range(20_000):
        body = rng.choice(valid_bodies)
        offset = rng.randrange(len(body) + 1)
        inserted_bytes = bytes(
            rng.choices(b'{}[]",: \\\n019.-+TZ\xc3', k=rng.randint(0, 2))
        )
        fuzzed_bodies.append(
            body[:offset] + inserted_bytes + body[offset + rng.randint(0, 3) :]
        )
    for body, actual in zip(
        fuzzed_bodies, decode_bodies(spark, fuzzed_bodies), strict=True
    ):
        assert actual == reference_decode(body), body


def test_decoding_sample_topic_matches_reference(spark, sample_dir):
    messages = read_messages(spark, sample_dir).select("message_id", "value")
    assert_rows_equal(
        decode(messages),
        [
            (message_id, *reference_decode(body))
            for message_id, body in collect_rows(messages)
        ],
    )


def test_filter_on_decoded_columns_does_not_repeat_parsing(spark, sample_dir):
    filtered_df = decode(read_messages(spark, sample_dir)).filter(
        "sensor_type = 'traffic' AND timestamp IS NOT NULL"
    )
    plan = get_physical_plan(filtered_df)
    assert (plan.count("from_json("), plan.count("split(")) == (1, 1)


def test_encode_produces_wire_format(spark):
    readings = [
        (at("07:05:09.12"), 'é/"\\\n\x1f', "traffic", -1),
        (at("2025-03-09T02:30"), "", None, None),
        NULL_READING,
    ]
    assert [
        body.decode()
        for (body,) in collect_rows(encode(make_df(spark, readings, schemas.READINGS)))
    ] == [
        r'{"timestamp":"2025-04-02T07:05:09.120000","location":"é/\"\\\n\u001F","sensor_type":"traffic","value":-1}',
        '{"timestamp":"2025-03-09T02:30:00","location":"","sensor_type":null,"value":null}',
        '{"timestamp":null,"location":null,"sensor_type":null,"value":null}',
    ]


def test_encode_decode_round_trip(spark, any_dir):
    readings = read_readings(spark, any_dir)
    assert_rows_equal(decode(encode(readings)), readings)
