WITH messages AS (
    SELECT DISTINCT message_seq, received_at, if(json_valid(payload), payload, NULL) AS j
    FROM sensor_messages
),
timed AS (
    SELECT *,
        regexp_extract(j ->> 'timestamp',
            '^(\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d+)?)(?:Z|([+-])(\d\d):(\d\d))?$',
            ['clock', 'sign', 'hours', 'minutes']) AS t,
        coalesce(try_cast(t['sign'] || t['hours'] AS INT) * 60
            + try_cast(t['sign'] || t['minutes'] AS INT), 0) AS ahead,
        CASE WHEN json_type(j, 'timestamp') IN ('BIGINT', 'UBIGINT')
             THEN epoch_ms((j ->> 'timestamp')::BIGINT)
             ELSE try_cast(t['clock'][:26] AS TIMESTAMP) - to_minutes(ahead) END AS utc
    FROM messages
),
judged AS (
    SELECT *,
        (json_type(j) = 'OBJECT'
            AND (utc IS NOT NULL OR (j ->> 'timestamp') IS NULL)
            AND list_has_all(['NULL', 'VARCHAR'], json_type(j, ['line_id', 'machine_state']))
            AND list_has_all(['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'], json_type(j, ['temperature_c',
                'pressure_bar', 'vibration_mm_s', 'power_kw', 'throughput_units_hr']))
        ) IS NOT TRUE AS malformed,
        if(malformed, NULL, j) AS v
    FROM timed
)
SELECT message_seq, received_at, if(malformed, NULL, utc) AS timestamp,
    v ->> 'line_id' AS line_id,
    v ->> 'machine_state' AS machine_state,
    (v ->> 'temperature_c')::DOUBLE AS temperature_c,
    (v ->> 'pressure_bar')::DOUBLE AS pressure_bar,
    (v ->> 'vibration_mm_s')::DOUBLE AS vibration_mm_s,
    (v ->> 'power_kw')::DOUBLE AS power_kw,
    (v ->> 'throughput_units_hr')::DOUBLE AS throughput_units_hr,
    malformed
FROM judged
