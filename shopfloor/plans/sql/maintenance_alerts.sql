-- Clean events with high wear, high heat difference or a failure.
SELECT event_timestamp, plant, production_line, machine_id, tool_wear, temperature_delta,
  maintenance_status, machine_status, failure_type
FROM clean
WHERE tool_wear >= 170 OR temperature_delta >= 12 OR machine_failure = 1
