-- Raw events with the label of the first quality rule they break (null when valid).
-- NaN is out of range; it is tested explicitly so that no engine can prune NaN rows
-- through Parquet statistics, which do not record NaN.
SELECT
  *,
  CASE
    WHEN machine_id IS NULL THEN 'Missing Machine ID'
    WHEN event_time IS NULL THEN 'Missing Event Time'
    WHEN rpm <= 0 THEN 'Invalid RPM'
    WHEN torque <= 0 THEN 'Invalid Torque'
    WHEN tool_wear < 0 THEN 'Invalid Tool Wear'
    WHEN isnan(air_temperature) OR NOT (air_temperature BETWEEN 250 AND 350) THEN 'Invalid Air Temperature'
    WHEN isnan(process_temperature) OR NOT (process_temperature BETWEEN 250 AND 350) THEN 'Invalid Process Temperature'
  END AS quality_reason
FROM machine_events
