-- Quarantined raw rows per first broken rule.
SELECT quality_reason, count(*) AS rejected_rows
FROM labelled WHERE quality_reason IS NOT NULL GROUP BY quality_reason
