-- One row of fleet totals.
SELECT count(*) AS total_production, CAST(sum(machine_failure) AS BIGINT) AS total_failures,
  CASE WHEN isnan(avg(rpm)) OR isinf(avg(rpm)) THEN avg(rpm) ELSE CAST(round(CAST(avg(rpm) AS DECIMAL(38,9)), 2) AS DOUBLE) END AS avg_rpm, CASE WHEN isnan(avg(tool_wear)) OR isinf(avg(tool_wear)) THEN avg(tool_wear) ELSE CAST(round(CAST(avg(tool_wear) AS DECIMAL(38,9)), 2) AS DOUBLE) END AS avg_tool_wear
FROM clean
