-- Each reading with the wear band of the reading before it on the same machine and plant.
SELECT
  machine_id, plant, event_timestamp, kafka_partition, kafka_offset, ingestion_timestamp,
  maintenance_status, machine_status,
  lag(maintenance_status) OVER history AS previous_maintenance_status,
  coalesce(lag(maintenance_status) OVER history <> maintenance_status, false) AS band_changed
FROM clean
WINDOW history AS (
  PARTITION BY machine_id, plant
  ORDER BY event_timestamp NULLS FIRST, kafka_partition NULLS FIRST, kafka_offset NULLS FIRST, ingestion_timestamp NULLS FIRST
)
