-- Per plant availability inputs with unrounded means.
SELECT plant, count(*) AS total_events,
  count(*) FILTER (WHERE machine_failure = 0) AS running_events,
  avg(rpm) AS performance, avg(tool_wear) AS quality_proxy
FROM clean GROUP BY plant
