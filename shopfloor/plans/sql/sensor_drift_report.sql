-- Both cumulative shares at every value of either side, and their greatest difference.
WITH live AS (
  SELECT CAST(date_trunc('month', event_timestamp) AS DATE) AS month, product_type,
    unnest(['air_temperature', 'process_temperature', 'rpm', 'torque', 'tool_wear']) AS measurement,
    unnest([air_temperature, process_temperature, rpm, torque, tool_wear]::DOUBLE[]) AS value
  FROM clean WHERE event_timestamp IS NOT NULL AND product_type IS NOT NULL
), historic AS (
  SELECT type AS product_type,
    unnest(['air_temperature', 'process_temperature', 'rpm', 'torque', 'tool_wear']) AS measurement,
    unnest([air_temperature_k, process_temperature_k, rotational_speed_rpm, torque_nm, tool_wear_min]::DOUBLE[]) AS value
  FROM sensor_readings
), months AS (
  SELECT DISTINCT month, product_type, measurement FROM live
), pooled AS (
  SELECT month, product_type, measurement, value, 1 AS is_live FROM live
  UNION ALL
  SELECT month, product_type, measurement, value, 0 FROM months JOIN historic USING (product_type, measurement)
), known AS (
  SELECT *, value IS NOT NULL AND NOT isnan(value) AS counts FROM pooled
), totals AS (
  SELECT month, product_type, measurement,
    count(*) FILTER (counts AND is_live = 1) AS live_readings, count(*) FILTER (counts AND is_live = 0) AS historic_readings
  FROM known GROUP BY ALL
), shares AS (
  SELECT month, product_type, measurement,
    sum(is_live) OVER upto AS live_to, sum(1 - is_live) OVER upto AS historic_to
  FROM known WHERE counts
  WINDOW upto AS (PARTITION BY month, product_type, measurement ORDER BY value)
)
SELECT month, product_type, measurement, live_readings, historic_readings,
  CASE WHEN live_readings > 0 AND historic_readings > 0
    THEN max(abs(live_to / live_readings - historic_to / historic_readings)) END AS distance
FROM totals LEFT JOIN shares USING (month, product_type, measurement)
GROUP BY month, product_type, measurement, live_readings, historic_readings
