SELECT * REPLACE (if(duration_hr::TEXT LIKE '%nan', NULL, duration_hr) AS duration_hr),
    coalesce(duration_hr > 0 AND duration_hr::TEXT NOT LIKE '%nan', false) AS _duration_valid,
    _duration_valid AS _is_valid
FROM maintenance_records
