-- Every raw event with the first rule that it breaks, missing values and unknown failure types included.
SELECT * REPLACE (
  CASE
    WHEN quality_reason IS NOT NULL THEN quality_reason
    WHEN event_time || plant || production_line || work_center || shift || operator_id || production_order || machine_id
      || product_type || failure_type IS NULL THEN 'Missing Value'  -- any null makes the whole null
    WHEN air_temperature + process_temperature + rpm + torque + tool_wear + machine_failure IS NULL THEN 'Missing Value'
    WHEN isnan(air_temperature) OR isnan(process_temperature) OR isnan(torque) THEN 'Missing Value'
    WHEN failure_type NOT IN ('Tool Wear', 'Heat Dissipation', 'Power Failure', 'Overstrain', 'Random Failure', 'NONE')
      THEN 'Unknown Failure Type'
  END AS quality_reason
)
FROM labelled
