-- Daily failure rate of each line beside the rate of its preceding seven calendar days.
WITH daily AS (
  SELECT plant, production_line, CAST(event_timestamp AS DATE) AS day,
    count(*) AS production_count, CAST(sum(machine_failure) AS BIGINT) AS failure_count
  FROM clean WHERE event_timestamp IS NOT NULL GROUP BY ALL
), compared AS (
  SELECT *, CAST(coalesce(sum(production_count) OVER earlier, 0) AS BIGINT) AS prior_count, sum(failure_count) OVER earlier AS prior_failures
  FROM daily
  WINDOW earlier AS (
    PARTITION BY plant, production_line ORDER BY day RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
  )
)
SELECT plant, production_line, day, production_count, failure_count,
  round(failure_count / production_count * 100, 2) AS failure_rate,
  prior_count AS prior_production_count,
  CASE WHEN prior_count > 0 THEN round(prior_failures / prior_count * 100, 2) END AS prior_failure_rate
FROM compared
