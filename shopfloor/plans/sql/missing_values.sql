-- Null (or NaN, for doubles) values per sensor-file column.
SELECT 'udi' AS column_name, count(*) FILTER (WHERE udi IS NULL) AS missing FROM sensor_readings
UNION ALL SELECT 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS missing FROM sensor_readings
UNION ALL SELECT 'type' AS column_name, count(*) FILTER (WHERE type IS NULL) AS missing FROM sensor_readings
UNION ALL SELECT 'air_temperature_k' AS column_name, count(*) FILTER (WHERE air_temperature_k IS NULL OR isnan(air_temperature_k)) AS missing FROM sensor_readings
UNION ALL SELECT 'process_temperature_k' AS column_name, count(*) FILTER (WHERE process_temperature_k IS NULL OR isnan(process_temperature_k)) AS missing FROM sensor_readings
UNION ALL SELECT 'rotational_speed_rpm' AS column_name, count(*) FILTER (WHERE rotational_speed_rpm IS NULL) AS missing FROM sensor_readings
UNION ALL SELECT 'torque_nm' AS column_name, count(*) FILTER (WHERE torque_nm IS NULL OR isnan(torque_nm)) AS missing FROM sensor_readings
UNION ALL SELECT 'tool_wear_min' AS column_name, count(*) FILTER (WHERE tool_wear_min IS NULL) AS missing FROM sensor_readings
UNION ALL SELECT 'machine_failure' AS column_name, count(*) FILTER (WHERE machine_failure IS NULL) AS missing FROM sensor_readings
UNION ALL SELECT 'twf' AS column_name, count(*) FILTER (WHERE twf IS NULL) AS missing FROM sensor_readings
UNION ALL SELECT 'hdf' AS column_name, count(*) FILTER (WHERE hdf IS NULL) AS missing FROM sensor_readings
UNION ALL SELECT 'pwf' AS column_name, count(*) FILTER (WHERE pwf IS NULL) AS missing FROM sensor_readings
UNION ALL SELECT 'osf' AS column_name, count(*) FILTER (WHERE osf IS NULL) AS missing FROM sensor_readings
UNION ALL SELECT 'rnf' AS column_name, count(*) FILTER (WHERE rnf IS NULL) AS missing FROM sensor_readings
