-- Per plant output, failures, rounded means and failure rate over clean rows.
SELECT plant,
  count(*) AS production_count,
  CAST(sum(machine_failure) AS BIGINT) AS failure_count,
  CASE WHEN isnan(avg(rpm)) OR isinf(avg(rpm)) THEN avg(rpm) ELSE CAST(round(CAST(avg(rpm) AS DECIMAL(38,9)), 2) AS DOUBLE) END AS avg_rpm,
  CASE WHEN isnan(avg(torque)) OR isinf(avg(torque)) THEN avg(torque) ELSE CAST(round(CAST(avg(torque) AS DECIMAL(38,9)), 2) AS DOUBLE) END AS avg_torque,
  CASE WHEN isnan(avg(tool_wear)) OR isinf(avg(tool_wear)) THEN avg(tool_wear) ELSE CAST(round(CAST(avg(tool_wear) AS DECIMAL(38,9)), 2) AS DOUBLE) END AS avg_tool_wear,
  CASE WHEN isnan(avg(temperature_delta)) OR isinf(avg(temperature_delta)) THEN avg(temperature_delta) ELSE CAST(round(CAST(avg(temperature_delta) AS DECIMAL(38,9)), 2) AS DOUBLE) END AS avg_temperature_delta,
  CASE WHEN isnan(CAST(sum(machine_failure) AS DOUBLE) / count(*) * 100) OR isinf(CAST(sum(machine_failure) AS DOUBLE) / count(*) * 100) THEN CAST(sum(machine_failure) AS DOUBLE) / count(*) * 100 ELSE CAST(round(CAST(CAST(sum(machine_failure) AS DOUBLE) / count(*) * 100 AS DECIMAL(38,9)), 2) AS DOUBLE) END AS failure_rate
FROM clean GROUP BY plant
