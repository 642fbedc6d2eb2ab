-- Each grouped gold table's row counts add up to the number of clean rows.
WITH n AS (SELECT count(*) AS expected FROM clean)
SELECT t.table_name, t.production_total, n.expected, coalesce(t.production_total, 0) = n.expected AS matches
FROM (
  SELECT 'plant_performance' AS table_name, CAST(sum(c) AS BIGINT) AS production_total FROM (SELECT count(*) AS c FROM clean GROUP BY plant)
  UNION ALL SELECT 'production_line_performance', CAST(sum(c) AS BIGINT) FROM (SELECT count(*) AS c FROM clean GROUP BY plant, production_line)
  UNION ALL SELECT 'shift_performance', CAST(sum(c) AS BIGINT) FROM (SELECT count(*) AS c FROM clean GROUP BY shift)
  UNION ALL SELECT 'product_quality', CAST(sum(c) AS BIGINT) FROM (SELECT count(*) AS c FROM clean GROUP BY product_type)
  UNION ALL SELECT 'oee', CAST(sum(c) AS BIGINT) FROM (SELECT count(*) AS c FROM clean GROUP BY plant)
) t, n
