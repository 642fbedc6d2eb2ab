-- Per machine and plant: last reading, rounded mean wear and heat, and the statuses
-- of the latest row (greatest event time with null lowest, then partition, then offset).
SELECT machine_id, plant, last_seen, avg_tool_wear, avg_temperature_delta,
  latest.m AS maintenance_status, latest.s AS machine_status
FROM (
  SELECT machine_id, plant,
    max(event_timestamp) AS last_seen,
    CASE WHEN isnan(avg(tool_wear)) OR isinf(avg(tool_wear)) THEN avg(tool_wear) ELSE CAST(round(CAST(avg(tool_wear) AS DECIMAL(38,9)), 2) AS DOUBLE) END AS avg_tool_wear,
    CASE WHEN isnan(avg(temperature_delta)) OR isinf(avg(temperature_delta)) THEN avg(temperature_delta) ELSE CAST(round(CAST(avg(temperature_delta) AS DECIMAL(38,9)), 2) AS DOUBLE) END AS avg_temperature_delta,
    first(struct_pack(m := maintenance_status, s := machine_status)
          ORDER BY event_timestamp DESC NULLS LAST, kafka_partition DESC, kafka_offset DESC) AS latest
  FROM clean GROUP BY machine_id, plant
)
