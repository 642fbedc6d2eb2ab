-- One feature row per clean event.
SELECT event_timestamp, machine_id, plant, production_line, shift, product_type, rpm, torque, tool_wear, air_temperature, process_temperature, temperature_delta, maintenance_status, machine_status, machine_failure, failure_type
FROM clean
