-- Per week: failing machines, those that did not fail the week before, and those that no longer do.
WITH weeks AS (
  SELECT machine_id, CAST(date_trunc('week', event_timestamp) AS DATE) AS week, coalesce(bool_or(machine_failure = 1), false) AS fails
  FROM clean WHERE event_timestamp IS NOT NULL GROUP BY ALL
)
SELECT now.week, count(*) FILTER (now.fails) AS failing,
  count(*) FILTER (now.fails AND NOT coalesce(before.fails, false)) AS newly_failing,
  count(*) FILTER (NOT now.fails AND coalesce(before.fails, false)) AS recovered
FROM weeks AS now LEFT JOIN weeks AS before ON before.machine_id = now.machine_id AND before.week = now.week - 7
GROUP BY now.week
