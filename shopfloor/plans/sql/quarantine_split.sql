-- The quarantine table: raw rows that break a rule, with the first rule they break.
SELECT * FROM labelled WHERE quality_reason IS NOT NULL
