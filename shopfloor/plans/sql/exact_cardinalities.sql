-- Clean rows and exact distinct machines, plants and line names.
SELECT count(*) AS records_processed,
  count(DISTINCT machine_id) AS unique_machines,
  count(DISTINCT plant) AS plants,
  count(DISTINCT production_line) AS production_lines
FROM clean
