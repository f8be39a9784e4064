-- Raw readings with their validation flags.
SELECT *,
    coalesce(machine_state IN ('Running', 'Idle', 'Planned Downtime', 'Unplanned Downtime',
        'Maintenance Mode'), false) AS _state_valid,
    coalesce(temperature_c BETWEEN 0 AND 200, false) AS _temperature_c_valid,
    coalesce(pressure_bar BETWEEN 0 AND 15, false) AS _pressure_bar_valid,
    coalesce(vibration_mm_s BETWEEN 0 AND 30, false) AS _vibration_mm_s_valid,
    coalesce(power_kw BETWEEN 0 AND 400, false) AS _power_kw_valid,
    coalesce(throughput_units_hr BETWEEN 0 AND 200, false) AS _throughput_units_hr_valid,
    _temperature_c_valid AND _pressure_bar_valid AND _vibration_mm_s_valid
        AND _power_kw_valid AND _throughput_units_hr_valid AS in_range,
    _state_valid AND in_range AS _is_valid,
    list_count([temperature_c, pressure_bar, vibration_mm_s, power_kw, throughput_units_hr])
        + list_count([timestamp::VARCHAR, line_id, machine_state]) AS filled_cells
FROM typed_readings
