-- Each reading beside its machine's latest register entry by then.
SELECT kafka_partition, kafka_offset, ingestion_timestamp, event_timestamp, clean.machine_id, clean.plant,
  entry.entry_id, entry.installed_on, entry.plant AS plant_of_record
FROM clean LEFT JOIN LATERAL (
  SELECT * FROM machine_register
  WHERE machine_register.machine_id = clean.machine_id AND installed_on <= CAST(event_timestamp AS DATE)
  ORDER BY installed_on DESC, entry_id DESC LIMIT 1
) AS entry ON true
