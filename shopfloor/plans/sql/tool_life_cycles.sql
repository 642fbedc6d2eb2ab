-- Each machine's tools: a reading less worn than the one before it begins a new one.
WITH worn AS (
  SELECT *, coalesce(tool_wear < lag(tool_wear) OVER machine, true) AS begins
  FROM clean WHERE event_timestamp IS NOT NULL AND tool_wear IS NOT NULL
  WINDOW machine AS (PARTITION BY machine_id ORDER BY event_timestamp, kafka_partition, kafka_offset, ingestion_timestamp)
), numbered AS (
  SELECT *, sum(CAST(begins AS BIGINT)) OVER (
    PARTITION BY machine_id ORDER BY event_timestamp, kafka_partition, kafka_offset, ingestion_timestamp
    ROWS UNBOUNDED PRECEDING
  ) AS cycle
  FROM worn
)
SELECT machine_id, CAST(cycle AS BIGINT) AS cycle, min(event_timestamp) AS first_reading, max(event_timestamp) AS last_reading,
  arg_max(tool_wear, (event_timestamp, kafka_partition, kafka_offset, ingestion_timestamp)) AS final_wear,
  count(*) AS readings, count(*) FILTER (machine_failure = 1) AS failures
FROM numbered GROUP BY machine_id, cycle
