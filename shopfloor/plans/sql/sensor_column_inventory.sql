-- Position, name, type and non-null count of each sensor-file column.
SELECT 1 AS ordinal, 'udi' AS column_name, 'bigint' AS data_type, count(udi) AS non_null FROM sensor_readings
UNION ALL SELECT 2 AS ordinal, 'product_id' AS column_name, 'string' AS data_type, count(product_id) AS non_null FROM sensor_readings
UNION ALL SELECT 3 AS ordinal, 'type' AS column_name, 'string' AS data_type, count(type) AS non_null FROM sensor_readings
UNION ALL SELECT 4 AS ordinal, 'air_temperature_k' AS column_name, 'double' AS data_type, count(air_temperature_k) AS non_null FROM sensor_readings
UNION ALL SELECT 5 AS ordinal, 'process_temperature_k' AS column_name, 'double' AS data_type, count(process_temperature_k) AS non_null FROM sensor_readings
UNION ALL SELECT 6 AS ordinal, 'rotational_speed_rpm' AS column_name, 'bigint' AS data_type, count(rotational_speed_rpm) AS non_null FROM sensor_readings
UNION ALL SELECT 7 AS ordinal, 'torque_nm' AS column_name, 'double' AS data_type, count(torque_nm) AS non_null FROM sensor_readings
UNION ALL SELECT 8 AS ordinal, 'tool_wear_min' AS column_name, 'bigint' AS data_type, count(tool_wear_min) AS non_null FROM sensor_readings
UNION ALL SELECT 9 AS ordinal, 'machine_failure' AS column_name, 'bigint' AS data_type, count(machine_failure) AS non_null FROM sensor_readings
UNION ALL SELECT 10 AS ordinal, 'twf' AS column_name, 'bigint' AS data_type, count(twf) AS non_null FROM sensor_readings
UNION ALL SELECT 11 AS ordinal, 'hdf' AS column_name, 'bigint' AS data_type, count(hdf) AS non_null FROM sensor_readings
UNION ALL SELECT 12 AS ordinal, 'pwf' AS column_name, 'bigint' AS data_type, count(pwf) AS non_null FROM sensor_readings
UNION ALL SELECT 13 AS ordinal, 'osf' AS column_name, 'bigint' AS data_type, count(osf) AS non_null FROM sensor_readings
UNION ALL SELECT 14 AS ordinal, 'rnf' AS column_name, 'bigint' AS data_type, count(rnf) AS non_null FROM sensor_readings
