-- Data rows written per exported gold table: one fleet row, and one row per group of the others.
SELECT 'executive_dashboard' AS table_name, CAST(1 AS BIGINT) AS rows
UNION ALL SELECT 'plant_performance', count(*) FROM (SELECT plant FROM clean GROUP BY plant)
UNION ALL SELECT 'machine_health', count(*) FROM (SELECT machine_id, plant FROM clean GROUP BY machine_id, plant)
UNION ALL SELECT 'failure_summary', count(*) FROM (SELECT failure_type FROM clean WHERE machine_failure = 1 GROUP BY failure_type)
UNION ALL SELECT 'oee', count(*) FROM (SELECT plant FROM clean GROUP BY plant)
