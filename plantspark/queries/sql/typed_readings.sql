-- Raw readings, with NaN as null. It is recognised by its text here and elsewhere, because DuckDB
-- may answer numeric tests from Parquet statistics, which leave NaN out.
SELECT * REPLACE (
    if(temperature_c::TEXT LIKE '%nan', NULL, temperature_c) AS temperature_c,
    if(pressure_bar::TEXT LIKE '%nan', NULL, pressure_bar) AS pressure_bar,
    if(vibration_mm_s::TEXT LIKE '%nan', NULL, vibration_mm_s) AS vibration_mm_s,
    if(power_kw::TEXT LIKE '%nan', NULL, power_kw) AS power_kw,
    if(throughput_units_hr::TEXT LIKE '%nan', NULL, throughput_units_hr) AS throughput_units_hr)
FROM sensor_readings
