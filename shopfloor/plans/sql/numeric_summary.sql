-- Count, mean, sample std, min, interpolated quartiles and max of each numeric sensor column, NaN as missing.
SELECT 'udi' AS column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
  quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM (SELECT CASE WHEN isnan(CAST(udi AS DOUBLE)) THEN NULL ELSE CAST(udi AS DOUBLE) END AS x FROM sensor_readings)
UNION ALL SELECT 'air_temperature_k' AS column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
  quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM (SELECT CASE WHEN isnan(CAST(air_temperature_k AS DOUBLE)) THEN NULL ELSE CAST(air_temperature_k AS DOUBLE) END AS x FROM sensor_readings)
UNION ALL SELECT 'process_temperature_k' AS column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
  quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM (SELECT CASE WHEN isnan(CAST(process_temperature_k AS DOUBLE)) THEN NULL ELSE CAST(process_temperature_k AS DOUBLE) END AS x FROM sensor_readings)
UNION ALL SELECT 'rotational_speed_rpm' AS column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
  quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM (SELECT CASE WHEN isnan(CAST(rotational_speed_rpm AS DOUBLE)) THEN NULL ELSE CAST(rotational_speed_rpm AS DOUBLE) END AS x FROM sensor_readings)
UNION ALL SELECT 'torque_nm' AS column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
  quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM (SELECT CASE WHEN isnan(CAST(torque_nm AS DOUBLE)) THEN NULL ELSE CAST(torque_nm AS DOUBLE) END AS x FROM sensor_readings)
UNION ALL SELECT 'tool_wear_min' AS column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
  quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM (SELECT CASE WHEN isnan(CAST(tool_wear_min AS DOUBLE)) THEN NULL ELSE CAST(tool_wear_min AS DOUBLE) END AS x FROM sensor_readings)
UNION ALL SELECT 'machine_failure' AS column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
  quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM (SELECT CASE WHEN isnan(CAST(machine_failure AS DOUBLE)) THEN NULL ELSE CAST(machine_failure AS DOUBLE) END AS x FROM sensor_readings)
UNION ALL SELECT 'twf' AS column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
  quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM (SELECT CASE WHEN isnan(CAST(twf AS DOUBLE)) THEN NULL ELSE CAST(twf AS DOUBLE) END AS x FROM sensor_readings)
UNION ALL SELECT 'hdf' AS column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
  quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM (SELECT CASE WHEN isnan(CAST(hdf AS DOUBLE)) THEN NULL ELSE CAST(hdf AS DOUBLE) END AS x FROM sensor_readings)
UNION ALL SELECT 'pwf' AS column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
  quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM (SELECT CASE WHEN isnan(CAST(pwf AS DOUBLE)) THEN NULL ELSE CAST(pwf AS DOUBLE) END AS x FROM sensor_readings)
UNION ALL SELECT 'osf' AS column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
  quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM (SELECT CASE WHEN isnan(CAST(osf AS DOUBLE)) THEN NULL ELSE CAST(osf AS DOUBLE) END AS x FROM sensor_readings)
UNION ALL SELECT 'rnf' AS column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
  quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM (SELECT CASE WHEN isnan(CAST(rnf AS DOUBLE)) THEN NULL ELSE CAST(rnf AS DOUBLE) END AS x FROM sensor_readings)
