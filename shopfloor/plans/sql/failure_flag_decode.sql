-- Failure type of each sensor reading: the first set flag in the order twf, hdf, pwf, osf, rnf.
SELECT udi,
  CASE WHEN twf = 1 THEN 'Tool Wear' WHEN hdf = 1 THEN 'Heat Dissipation' WHEN pwf = 1 THEN 'Power Failure'
       WHEN osf = 1 THEN 'Overstrain' WHEN rnf = 1 THEN 'Random Failure' ELSE 'NONE' END AS failure_type
FROM sensor_readings
