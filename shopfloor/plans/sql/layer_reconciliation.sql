-- Raw rows against clean plus quarantined rows.
SELECT bronze_rows, silver_rows, quarantine_rows, bronze_rows = silver_rows + quarantine_rows AS balanced
FROM (
  SELECT count(*) AS bronze_rows,
    count(*) FILTER (WHERE quality_reason IS NULL) AS silver_rows,
    count(*) FILTER (WHERE quality_reason IS NOT NULL) AS quarantine_rows
  FROM labelled
)
