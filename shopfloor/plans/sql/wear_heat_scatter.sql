-- Per machine and plant mean wear against mean heat, with the latest maintenance status.
SELECT machine_id,
  CASE WHEN isnan(avg(tool_wear)) OR isinf(avg(tool_wear)) THEN avg(tool_wear) ELSE CAST(round(CAST(avg(tool_wear) AS DECIMAL(38,9)), 2) AS DOUBLE) END AS avg_tool_wear,
  CASE WHEN isnan(avg(temperature_delta)) OR isinf(avg(temperature_delta)) THEN avg(temperature_delta) ELSE CAST(round(CAST(avg(temperature_delta) AS DECIMAL(38,9)), 2) AS DOUBLE) END AS avg_temperature_delta,
  first(maintenance_status ORDER BY event_timestamp DESC NULLS LAST, kafka_partition DESC, kafka_offset DESC) AS maintenance_status
FROM clean GROUP BY machine_id, plant
