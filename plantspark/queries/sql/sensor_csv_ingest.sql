WITH records AS (
    SELECT ingest_seq, file_name,
        regexp_extract_all(raw_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS fields,
        len(fields) = 9 AND array_to_string(fields, ',') = raw_text AS complete,
        [if(x LIKE '"%', replace(x[2:-2], '""', '"'), x) FOR x IN fields] AS texts,
        [if(x IN ('', 'NA', 'N/A', 'null', 'NaN'), NULL, x) FOR x IN texts] AS f
    FROM sensor_csv_lines
    WHERE NOT regexp_full_match(raw_text, '\s*')
        AND split_part(raw_text, ',', 1) NOT IN ('timestamp', '"timestamp"')
),
judged AS (
    SELECT ingest_seq, file_name,
        NOT (complete
            AND (f[1] IS NULL OR (try_cast(trim(f[1]) AS TIMESTAMP) IS NOT NULL AND regexp_full_match(
                f[1], ' *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)? *')))
            AND len([x FOR x IN f[4:8]
                     IF NOT regexp_full_match(x, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')]) = 0
            AND (f[9] IS NULL OR lower(trim(f[9])) IN ('true', 'false'))) AS malformed,
        if(malformed, NULL, f) AS v
    FROM records
)
SELECT ingest_seq, file_name, trim(v[1])[:26]::TIMESTAMP AS timestamp,
    v[2] AS line_id, v[3] AS machine_state,
    v[4]::DOUBLE AS temperature_c, v[5]::DOUBLE AS pressure_bar, v[6]::DOUBLE AS vibration_mm_s,
    v[7]::DOUBLE AS power_kw, v[8]::DOUBLE AS throughput_units_hr,
    lower(trim(v[9])) = 'true' AS is_anomaly_flag, malformed
FROM judged
