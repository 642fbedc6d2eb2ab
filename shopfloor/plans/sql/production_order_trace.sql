-- Each production order's time span, places, machines, people and failures; repeated landings of a message count once.
WITH messages AS (
  SELECT * FROM clean WHERE production_order IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY kafka_partition, kafka_offset ORDER BY ingestion_timestamp NULLS LAST) = 1
)
SELECT production_order, min(event_timestamp) AS first_reading, max(event_timestamp) AS last_reading,
  coalesce(list_sort(list(DISTINCT plant) FILTER (plant IS NOT NULL)), []) AS plants,
  coalesce(list_sort(list(DISTINCT work_center) FILTER (work_center IS NOT NULL)), []) AS work_centers,
  coalesce(list_sort(list(DISTINCT machine_id)), []) AS machines,
  coalesce(list_sort(list(DISTINCT operator_id) FILTER (operator_id IS NOT NULL)), []) AS operators,
  count(*) AS readings, count(*) FILTER (machine_failure = 1) AS failures,
  coalesce(list_sort(list(DISTINCT failure_type) FILTER (machine_failure = 1 AND failure_type IS NOT NULL)), []) AS failure_types
FROM messages GROUP BY production_order
