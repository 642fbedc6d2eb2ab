-- Sensor-file columns mapped to event fields.
SELECT udi, product_id AS machine_id, type AS product_type,
  air_temperature_k AS air_temperature, process_temperature_k AS process_temperature,
  CAST(rotational_speed_rpm AS INTEGER) AS rpm, torque_nm AS torque,
  CAST(tool_wear_min AS INTEGER) AS tool_wear, CAST(machine_failure AS INTEGER) AS machine_failure
FROM sensor_readings
