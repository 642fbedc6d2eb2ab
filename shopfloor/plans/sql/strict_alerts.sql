-- Clean events with wear above 170 or heat difference above 12.
SELECT machine_id, plant, tool_wear, temperature_delta, maintenance_status
FROM clean WHERE tool_wear > 170 OR temperature_delta > 12
