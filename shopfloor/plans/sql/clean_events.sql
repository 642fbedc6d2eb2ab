-- Valid raw events, enriched: the clean (silver) layer in its 26-column layout.
SELECT
  kafka_timestamp, kafka_partition, kafka_offset, ingestion_timestamp, source_system,
  event_time, plant, production_line, work_center, shift, operator_id, production_order,
  machine_id, product_type, air_temperature, process_temperature, rpm, torque, tool_wear,
  machine_failure, failure_type,
  quality_reason,
  CASE
    WHEN NOT regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:?\d{2})?') THEN NULL
    WHEN regexp_matches(event_time, '(Z|[+-]\d{2}:?\d{2})$') THEN timezone('UTC', try_cast(event_time AS TIMESTAMPTZ))
    ELSE try_cast(event_time AS TIMESTAMP)
  END AS event_timestamp,
  process_temperature - air_temperature AS temperature_delta,
  CASE WHEN tool_wear < 50 THEN 'Healthy' WHEN tool_wear < 150 THEN 'Monitor' ELSE 'Replace Soon' END AS maintenance_status,
  CASE WHEN machine_failure = 1 THEN 'FAILED' ELSE 'RUNNING' END AS machine_status
FROM labelled
WHERE quality_reason IS NULL
