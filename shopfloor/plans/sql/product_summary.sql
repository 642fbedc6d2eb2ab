-- Narrow per product type summary.
SELECT product_type, count(*) AS production, CAST(sum(machine_failure) AS BIGINT) AS failures,
  CASE WHEN isnan(avg(temperature_delta)) OR isinf(avg(temperature_delta)) THEN avg(temperature_delta) ELSE CAST(round(CAST(avg(temperature_delta) AS DECIMAL(38,9)), 2) AS DOUBLE) END AS avg_temperature_delta
FROM clean GROUP BY product_type
