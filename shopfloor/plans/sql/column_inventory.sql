-- Position, name, type and non-null count of each raw event column.
SELECT 1 AS ordinal, 'kafka_timestamp' AS column_name, 'timestamp' AS data_type, count(kafka_timestamp) AS non_null FROM machine_events
UNION ALL SELECT 2 AS ordinal, 'kafka_partition' AS column_name, 'int' AS data_type, count(kafka_partition) AS non_null FROM machine_events
UNION ALL SELECT 3 AS ordinal, 'kafka_offset' AS column_name, 'bigint' AS data_type, count(kafka_offset) AS non_null FROM machine_events
UNION ALL SELECT 4 AS ordinal, 'ingestion_timestamp' AS column_name, 'timestamp' AS data_type, count(ingestion_timestamp) AS non_null FROM machine_events
UNION ALL SELECT 5 AS ordinal, 'source_system' AS column_name, 'string' AS data_type, count(source_system) AS non_null FROM machine_events
UNION ALL SELECT 6 AS ordinal, 'event_time' AS column_name, 'string' AS data_type, count(event_time) AS non_null FROM machine_events
UNION ALL SELECT 7 AS ordinal, 'plant' AS column_name, 'string' AS data_type, count(plant) AS non_null FROM machine_events
UNION ALL SELECT 8 AS ordinal, 'production_line' AS column_name, 'string' AS data_type, count(production_line) AS non_null FROM machine_events
UNION ALL SELECT 9 AS ordinal, 'work_center' AS column_name, 'string' AS data_type, count(work_center) AS non_null FROM machine_events
UNION ALL SELECT 10 AS ordinal, 'shift' AS column_name, 'string' AS data_type, count(shift) AS non_null FROM machine_events
UNION ALL SELECT 11 AS ordinal, 'operator_id' AS column_name, 'string' AS data_type, count(operator_id) AS non_null FROM machine_events
UNION ALL SELECT 12 AS ordinal, 'production_order' AS column_name, 'string' AS data_type, count(production_order) AS non_null FROM machine_events
UNION ALL SELECT 13 AS ordinal, 'machine_id' AS column_name, 'string' AS data_type, count(machine_id) AS non_null FROM machine_events
UNION ALL SELECT 14 AS ordinal, 'product_type' AS column_name, 'string' AS data_type, count(product_type) AS non_null FROM machine_events
UNION ALL SELECT 15 AS ordinal, 'air_temperature' AS column_name, 'double' AS data_type, count(air_temperature) AS non_null FROM machine_events
UNION ALL SELECT 16 AS ordinal, 'process_temperature' AS column_name, 'double' AS data_type, count(process_temperature) AS non_null FROM machine_events
UNION ALL SELECT 17 AS ordinal, 'rpm' AS column_name, 'int' AS data_type, count(rpm) AS non_null FROM machine_events
UNION ALL SELECT 18 AS ordinal, 'torque' AS column_name, 'double' AS data_type, count(torque) AS non_null FROM machine_events
UNION ALL SELECT 19 AS ordinal, 'tool_wear' AS column_name, 'int' AS data_type, count(tool_wear) AS non_null FROM machine_events
UNION ALL SELECT 20 AS ordinal, 'machine_failure' AS column_name, 'int' AS data_type, count(machine_failure) AS non_null FROM machine_events
UNION ALL SELECT 21 AS ordinal, 'failure_type' AS column_name, 'string' AS data_type, count(failure_type) AS non_null FROM machine_events
