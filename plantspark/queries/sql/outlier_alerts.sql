SELECT sensor_values.*, lower_fence, upper_fence, if(value < lower_fence, 'low', 'high') AS side
FROM sensor_values JOIN dq_iqr_outliers USING (sensor)
WHERE value < lower_fence OR value > upper_fence
