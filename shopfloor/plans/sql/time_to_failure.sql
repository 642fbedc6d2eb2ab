-- Each reading beside its machine's first failure after it.
WITH timed AS (
  SELECT * FROM clean WHERE event_timestamp IS NOT NULL
), failures AS (
  SELECT DISTINCT machine_id, event_timestamp AS next_failure FROM timed WHERE machine_failure = 1
)
SELECT event_timestamp, timed.machine_id, plant, product_type, air_temperature, process_temperature, temperature_delta,
  rpm, torque, tool_wear, machine_failure, next_failure,
  (epoch_us(next_failure) - epoch_us(event_timestamp)) / 3.6e9 AS hours_to_failure
FROM timed ASOF LEFT JOIN failures
  ON timed.machine_id = failures.machine_id AND timed.event_timestamp < failures.next_failure
