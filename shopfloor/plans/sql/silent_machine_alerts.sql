-- Gaps of a week or more between a machine's messages, or since its last one.
WITH contacts AS (
  SELECT DISTINCT machine_id, kafka_timestamp FROM machine_events WHERE machine_id IS NOT NULL
), gaps AS (
  SELECT machine_id, kafka_timestamp AS silent_since, lead(kafka_timestamp) OVER (PARTITION BY machine_id ORDER BY kafka_timestamp) AS resumed_at
  FROM contacts
)
SELECT *, (epoch_us(coalesce(resumed_at, (SELECT max(kafka_timestamp) FROM machine_events))) - epoch_us(silent_since)) / 3.6e9 AS silent_hours
FROM gaps WHERE silent_hours >= 168
