-- Per machine and plant: last reading, peak wear and heat, latest statuses.
SELECT machine_id, plant, last_seen, tool_wear, temperature_delta,
  latest.m AS maintenance_status, latest.s AS machine_status
FROM (
  SELECT machine_id, plant,
    max(event_timestamp) AS last_seen,
    max(tool_wear) AS tool_wear,
    max(temperature_delta) AS temperature_delta,
    first(struct_pack(m := maintenance_status, s := machine_status)
          ORDER BY event_timestamp DESC NULLS LAST, kafka_partition DESC, kafka_offset DESC) AS latest
  FROM clean GROUP BY machine_id, plant
)
