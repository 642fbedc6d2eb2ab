-- Each failure type's percentage of all failures among clean rows.
SELECT failure_type, failure_count, failure_count * 100.0 / sum(failure_count) OVER () AS share_pct
FROM (SELECT failure_type, count(*) AS failure_count FROM clean WHERE machine_failure = 1 GROUP BY failure_type)
