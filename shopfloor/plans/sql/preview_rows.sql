-- The first 20 raw rows in landing order.
SELECT * FROM machine_events ORDER BY kafka_partition, kafka_offset, ingestion_timestamp LIMIT 20
