-- Null (or NaN, for doubles) values per raw event column.
SELECT 'kafka_timestamp' AS column_name, count(*) FILTER (WHERE kafka_timestamp IS NULL) AS missing FROM machine_events
UNION ALL SELECT 'kafka_partition' AS column_name, count(*) FILTER (WHERE kafka_partition IS NULL) AS missing FROM machine_events
UNION ALL SELECT 'kafka_offset' AS column_name, count(*) FILTER (WHERE kafka_offset IS NULL) AS missing FROM machine_events
UNION ALL SELECT 'ingestion_timestamp' AS column_name, count(*) FILTER (WHERE ingestion_timestamp IS NULL) AS missing FROM machine_events
UNION ALL SELECT 'source_system' AS column_name, count(*) FILTER (WHERE source_system IS NULL) AS missing FROM machine_events
UNION ALL SELECT 'event_time' AS column_name, count(*) FILTER (WHERE event_time IS NULL) AS missing FROM machine_events
UNION ALL SELECT 'plant' AS column_name, count(*) FILTER (WHERE plant IS NULL) AS missing FROM machine_events
UNION ALL SELECT 'production_line' AS column_name, count(*) FILTER (WHERE production_line IS NULL) AS missing FROM machine_events
UNION ALL SELECT 'work_center' AS column_name, count(*) FILTER (WHERE work_center IS NULL) AS missing FROM machine_events
UNION ALL SELECT 'shift' AS column_name, count(*) FILTER (WHERE shift IS NULL) AS missing FROM machine_events
UNION ALL SELECT 'operator_id' AS column_name, count(*) FILTER (WHERE operator_id IS NULL) AS missing FROM machine_events
UNION ALL SELECT 'production_order' AS column_name, count(*) FILTER (WHERE production_order IS NULL) AS missing FROM machine_events
UNION ALL SELECT 'machine_id' AS column_name, count(*) FILTER (WHERE machine_id IS NULL) AS missing FROM machine_events
UNION ALL SELECT 'product_type' AS column_name, count(*) FILTER (WHERE product_type IS NULL) AS missing FROM machine_events
UNION ALL SELECT 'air_temperature' AS column_name, count(*) FILTER (WHERE air_temperature IS NULL OR isnan(air_temperature)) AS missing FROM machine_events
UNION ALL SELECT 'process_temperature' AS column_name, count(*) FILTER (WHERE process_temperature IS NULL OR isnan(process_temperature)) AS missing FROM machine_events
UNION ALL SELECT 'rpm' AS column_name, count(*) FILTER (WHERE rpm IS NULL) AS missing FROM machine_events
UNION ALL SELECT 'torque' AS column_name, count(*) FILTER (WHERE torque IS NULL OR isnan(torque)) AS missing FROM machine_events
UNION ALL SELECT 'tool_wear' AS column_name, count(*) FILTER (WHERE tool_wear IS NULL) AS missing FROM machine_events
UNION ALL SELECT 'machine_failure' AS column_name, count(*) FILTER (WHERE machine_failure IS NULL) AS missing FROM machine_events
UNION ALL SELECT 'failure_type' AS column_name, count(*) FILTER (WHERE failure_type IS NULL) AS missing FROM machine_events
