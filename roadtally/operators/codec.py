"""Encode and decode the sensor wire format: one UTF-8 JSON object per reading."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtally import schemas
from roadtally.functions.clock import SECOND, is_period_boundary

_DATE_HOUR_MINUTE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_SECONDS_PATTERN = r":\d\d(?:\.\d++)?"
_ZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_MIN_EPOCH_SECOND = -62_135_596_800  # 0001-01-01T00:00:00Z
_MAX_EPOCH_SECOND = 253_402_300_799  # 9999-12-31T23:59:59Z

# Fast path for the standard sensor payload: the four keys in order, a UTC timestamp, no escapes and a small count.
_UNESCAPED_STRING_PATTERN = r'"[^"\\\x00-\x1f]*+"'
_FAST_PATH_BODY_PATTERN = (
    rf'^\{{"timestamp": ?"{_DATE_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN}Z?", ?"location": ?{_UNESCAPED_STRING_PATTERN}, ?'
    rf'"sensor_type": ?{_UNESCAPED_STRING_PATTERN}, ?"value": ?(?:0|[1-9]\d{{0,8}})\}}\z'
)
_FAST_PATH_EXPRS = (
    f"""IF(_text RLIKE r'{_FAST_PATH_BODY_PATTERN}', split(_text, '"'), NULL) AS _pieces""",
    """IF(_pieces IS NULL, NULL, struct(
        try_cast(IF(endswith(_pieces[3], 'Z'), _pieces[3], _pieces[3] || 'Z') AS TIMESTAMP_LTZ) AS timestamp,
        _pieces[7] AS location,
        _pieces[11] AS sensor_type,
        int(substring(_pieces[14], 2, length(_pieces[14]) - 2)) AS value
    )) AS _usual""",
)

# The JSON parser rejects the whole body if one field has the wrong type. Reading all fields as strings avoids
# that, but cannot distinguish "60" from 60. To preserve the type, strings are prefixed with ~, and numbers are
# quoted and suffixed with ~. Neither rewrite makes an invalid body valid.
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_STRING_OR_NUMBER_PATTERN = (
    rf'"((?:[^"\\]++|\\.)*+)"?|(?<![\d.])({_NUMBER_PATTERN})(?=\s*+[,\]}}])'
)
_MARKED_FIELDS_SCHEMA = ", ".join(
    f"`~{name}` STRING" for name in schemas.READINGS.names
)

# The parser also ignores anything after the first complete value. A body is a single complete object only if the
# appended `seal` sentinel is the next element. A body cannot spoof it, because all its own keys are prefixed with ~.
_JSON_FALLBACK_EXPRS = (
    rf"""regexp_replace(IF(_usual IS NULL, _text, NULL), r'{_STRING_OR_NUMBER_PATTERN}', '"$2~$1"') AS _marked""",
    f"""from_json(
        '{{"parts":[' || _marked || ',{{"seal":true}}]}}',
        'parts ARRAY<STRUCT<{_MARKED_FIELDS_SCHEMA}, seal BOOLEAN>>, malformed STRING',
        map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'malformed')
    ) AS _envelope""",
    "IF(_envelope.malformed IS NULL AND get(_envelope.parts, 1).seal, get(_envelope.parts, 0), NULL) AS _body",
)

# An ISO 8601 calendar, ordinal or week date and a time, each in basic or extended format. Groups 6 to 9 (minutes,
# seconds, fraction and zone) are optional. A plain cast would also accept a bare year or time of day.
_ISO_DATE_PATTERN = r"((?!0000)\d{4})(-?)(\d\d\2\d\d|\d{3}|W\d\d\2[1-7])"
_ISO_TIMESTAMP_PATTERN = rf"^~{_ISO_DATE_PATTERN}[T ](\d\d)(?:(:?)(\d\d)(?:\5(\d\d)(?:[.,](\d++))?)?)?({_ZONE_PATTERN})?\z"
_INTEGER_PATTERN = r"^-?\d{1,18}(?=~\z)"
_NAME_PATTERN = rf"(?s)^(?:~(.*+)|({_NUMBER_PATTERN})~)\z"
_FIELD_VALIDATION_EXPRS = (
    f"""IF(
        _body.`~timestamp` RLIKE r'{_ISO_TIMESTAMP_PATTERN}',
        regexp_replace(_body.`~timestamp`, r'{_ISO_TIMESTAMP_PATTERN}', '$1|$3|$4|$6|$7|$8|$9'),
        NULL
    ) AS _time""",
    "int(left(_time, 4)) AS _year",
    "split_part(_time, '|', 2) AS _day",
    # ISO week 1 is the week containing 4 January.
    """CASE
        WHEN startswith(_day, 'W')
            THEN date_add(trunc(make_date(_year, 1, 4), 'week'), 7 * int(substr(_day, 2, 2)) + int(right(_day, 1)) - 8)
        WHEN length(_day) = 3 THEN date_add(make_date(_year, 1, 1), int(_day) - 1)
        ELSE try_cast(concat(left(_time, 4), '-', left(_day, 2), '-', right(_day, 2)) AS DATE)
    END AS _date""",
    """concat(
        IF(IF(startswith(_day, 'W'), extract(YEAROFWEEK FROM _date), year(_date)) = _year, string(_date), NULL),
        'T', split_part(_time, '|', 3), ':', rpad(split_part(_time, '|', 4), 2, '0'),
        ':', rpad(split_part(_time, '|', 5), 2, '0'), '.', rpad(split_part(_time, '|', 6), 6, '0'),
        IF(endswith(_time, '|'), 'Z', split_part(_time, '|', 7))
    ) AS _zoned_time""",
    f"bigint(regexp_substr(_body.`~timestamp`, r'{_INTEGER_PATTERN}')) AS _seconds",
    f"""struct(
        coalesce(
            try_cast(_zoned_time AS TIMESTAMP_LTZ),
            timestamp_seconds(IF(_seconds BETWEEN {_MIN_EPOCH_SECOND} AND {_MAX_EPOCH_SECOND}, _seconds, NULL))
        ) AS timestamp,
        IF(_body.`~location` RLIKE r'{_NAME_PATTERN}', regexp_replace(_body.`~location`, r'{_NAME_PATTERN}', '$1$2'), NULL) AS location,
        IF(
            _body.`~sensor_type` RLIKE r'{_NAME_PATTERN}', regexp_replace(_body.`~sensor_type`, r'{_NAME_PATTERN}', '$1$2'), NULL
        ) AS sensor_type,
        try_cast(regexp_substr(_body.`~value`, r'{_INTEGER_PATTERN}') AS INT) AS value
    ) AS _parsed""",
)


def decode(messages: DataFrame) -> DataFrame:
    """Replace the binary `value` with the decoded reading fields; other columns pass through.

    Malformed input never raises. A body that is not a single JSON object yields four nulls, and a missing or
    invalid field becomes null without affecting the others. Timestamps without a time zone are treated as UTC.

    Decoding is the main cost of every job that reads messages, so bodies in the standard layout take
    a fast path that splits on quotes. Only the rest fall back to the JSON parser.
    """
    passthrough_cols = [name for name in messages.columns if name != "value"]
    text_expr = "try_validate_utf8(string(value)) AS _text"
    parsed = messages.selectExpr(
        "*",
        text_expr,
        *_FAST_PATH_EXPRS,
        *_JSON_FALLBACK_EXPRS,
        *_FIELD_VALIDATION_EXPRS,
    )
    # The generator blocks predicate pushdown, which would decode the body again for each filter.
    return parsed.select(
        *passthrough_cols, F.expr("inline(array(coalesce(_usual, _parsed)))")
    )


def encode(readings: DataFrame) -> DataFrame:
    """Serialise readings as keyless messages with a binary `value` that round-trips exactly through `decode`."""
    reading = F.struct(*schemas.READINGS.names)

    def as_json(timestamp_format: str) -> Column:
        return F.to_json(
            reading,
            {
                "timestampFormat": timestamp_format,
                "timeZone": "UTC",
                "ignoreNullFields": "false",
            },
        )

    seconds_json = as_json("yyyy-MM-dd'T'HH:mm:ss")
    micros_json = as_json("yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    body = F.when(is_period_boundary("timestamp", SECOND), seconds_json).otherwise(
        micros_json
    )
    return readings.select(body.cast("binary").alias("value"))
