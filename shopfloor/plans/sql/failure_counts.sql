-- Failed clean events per failure type.
SELECT failure_type, count(*) AS failure_count
FROM clean WHERE machine_failure = 1 GROUP BY failure_type
