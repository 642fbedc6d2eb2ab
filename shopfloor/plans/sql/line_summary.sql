-- Narrow per plant and line summary.
SELECT plant, production_line,
  count(*) AS production_count,
  CAST(sum(machine_failure) AS BIGINT) AS failures,
  CASE WHEN isnan(avg(rpm)) OR isinf(avg(rpm)) THEN avg(rpm) ELSE CAST(round(CAST(avg(rpm) AS DECIMAL(38,9)), 2) AS DOUBLE) END AS avg_rpm,
  CASE WHEN isnan(avg(torque)) OR isinf(avg(torque)) THEN avg(torque) ELSE CAST(round(CAST(avg(torque) AS DECIMAL(38,9)), 2) AS DOUBLE) END AS avg_torque
FROM clean GROUP BY plant, production_line
