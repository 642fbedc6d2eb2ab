-- Unweighted mean of per-plant rounded availability, and its gauge band.
SELECT availability,
  CASE WHEN availability IS NULL THEN NULL WHEN availability < 60 THEN '0-60'
       WHEN availability < 85 THEN '60-85' ELSE '85-100' END AS band
FROM (
  SELECT avg(availability) AS availability FROM (
    SELECT CASE WHEN isnan(CAST(count(*) FILTER (WHERE machine_failure = 0) AS DOUBLE) / count(*) * 100) OR isinf(CAST(count(*) FILTER (WHERE machine_failure = 0) AS DOUBLE) / count(*) * 100) THEN CAST(count(*) FILTER (WHERE machine_failure = 0) AS DOUBLE) / count(*) * 100 ELSE CAST(round(CAST(CAST(count(*) FILTER (WHERE machine_failure = 0) AS DOUBLE) / count(*) * 100 AS DECIMAL(38,9)), 2) AS DOUBLE) END AS availability
    FROM clean GROUP BY plant
  )
)
