-- Every message with the reading in its body.
SELECT
    message_id,
    topic_partition,
    arrived_at,
    coalesce(octet_length(payload), 0) AS body_bytes,
    CASE
        WHEN json_type(body, '$.timestamp') IN ('BIGINT', 'UBIGINT')
            THEN try(to_timestamp(time_text::BIGINT))
        WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?')
            THEN try_cast(time_text AS TIMESTAMP) AT TIME ZONE 'UTC'
        WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)')
            THEN try_cast(time_text AS TIMESTAMPTZ)
    END AS "timestamp",
    CASE WHEN json_type(body, '$.location') NOT IN ('OBJECT', 'ARRAY', 'BOOLEAN') THEN body ->> '$.location' END AS location,
    CASE
        WHEN json_type(body, '$.sensor_type') NOT IN ('OBJECT', 'ARRAY', 'BOOLEAN') THEN body ->> '$.sensor_type'
    END AS sensor_type,
    CASE
        WHEN json_type(body, '$.value') IN ('BIGINT', 'UBIGINT') THEN try_cast(body ->> '$.value' AS INTEGER)
    END AS value
FROM (
    SELECT *, body ->> '$.timestamp' AS time_text
    FROM (
        SELECT *, CASE WHEN json_valid(body_text) THEN body_text END AS body
        FROM (
            SELECT message_id, topic_partition, arrived_at, value AS payload, try(decode(value)) AS body_text
            FROM sensor_messages
        )
    )
)
