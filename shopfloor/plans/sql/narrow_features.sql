-- Narrow per-event feature rows.
SELECT event_timestamp, machine_id, plant, product_type, rpm, torque, tool_wear,
  temperature_delta, maintenance_status, machine_failure
FROM clean
