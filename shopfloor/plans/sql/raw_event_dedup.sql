-- Each topic message once, as it landed first.
SELECT * FROM machine_events
QUALIFY row_number() OVER (PARTITION BY kafka_partition, kafka_offset ORDER BY ingestion_timestamp NULLS LAST) = 1
