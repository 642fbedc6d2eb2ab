-- The sensor file's readings as event fields with their decoded failure type: what a
-- publish-and-land round trip must give back.
SELECT product_id AS machine_id, type AS product_type,
  air_temperature_k AS air_temperature, process_temperature_k AS process_temperature,
  CAST(rotational_speed_rpm AS INTEGER) AS rpm, torque_nm AS torque,
  CAST(tool_wear_min AS INTEGER) AS tool_wear, CAST(machine_failure AS INTEGER) AS machine_failure,
  CASE WHEN twf = 1 THEN 'Tool Wear' WHEN hdf = 1 THEN 'Heat Dissipation' WHEN pwf = 1 THEN 'Power Failure'
       WHEN osf = 1 THEN 'Overstrain' WHEN rnf = 1 THEN 'Random Failure' ELSE 'NONE' END AS failure_type
FROM sensor_readings
