-- Per plant availability proxy.
SELECT plant,
  count(*) AS total_events,
  count(*) FILTER (WHERE machine_failure = 0) AS running_events,
  CASE WHEN isnan(avg(rpm)) OR isinf(avg(rpm)) THEN avg(rpm) ELSE CAST(round(CAST(avg(rpm) AS DECIMAL(38,9)), 2) AS DOUBLE) END AS performance,
  CASE WHEN isnan(avg(tool_wear)) OR isinf(avg(tool_wear)) THEN avg(tool_wear) ELSE CAST(round(CAST(avg(tool_wear) AS DECIMAL(38,9)), 2) AS DOUBLE) END AS quality_proxy,
  CASE WHEN isnan(CAST(count(*) FILTER (WHERE machine_failure = 0) AS DOUBLE) / count(*) * 100) OR isinf(CAST(count(*) FILTER (WHERE machine_failure = 0) AS DOUBLE) / count(*) * 100) THEN CAST(count(*) FILTER (WHERE machine_failure = 0) AS DOUBLE) / count(*) * 100 ELSE CAST(round(CAST(CAST(count(*) FILTER (WHERE machine_failure = 0) AS DOUBLE) / count(*) * 100 AS DECIMAL(38,9)), 2) AS DOUBLE) END AS availability
FROM clean GROUP BY plant
