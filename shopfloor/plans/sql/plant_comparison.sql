-- Per plant output and failure rate.
SELECT plant, count(*) AS production_count, CASE WHEN isnan(CAST(sum(machine_failure) AS DOUBLE) / count(*) * 100) OR isinf(CAST(sum(machine_failure) AS DOUBLE) / count(*) * 100) THEN CAST(sum(machine_failure) AS DOUBLE) / count(*) * 100 ELSE CAST(round(CAST(CAST(sum(machine_failure) AS DOUBLE) / count(*) * 100 AS DECIMAL(38,9)), 2) AS DOUBLE) END AS failure_rate
FROM clean GROUP BY plant
