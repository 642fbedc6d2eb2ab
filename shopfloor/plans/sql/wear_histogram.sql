-- Machines' mean tool wear in 25 equal-width bins between its minimum and maximum.
WITH v AS (
  SELECT CASE WHEN isnan(avg(tool_wear)) OR isinf(avg(tool_wear)) THEN avg(tool_wear) ELSE CAST(round(CAST(avg(tool_wear) AS DECIMAL(38,9)), 2) AS DOUBLE) END AS w FROM clean GROUP BY machine_id, plant
), p AS (
  SELECT w FROM v WHERE w IS NOT NULL
), b AS (
  SELECT min(w) AS lo, max(w) AS hi, (max(w) - min(w)) / 25.0 AS width FROM p
), k AS (
  SELECT p.w, b.lo, b.hi, b.width,
    CASE WHEN b.hi = b.lo THEN 1
         ELSE least(greatest(CAST(floor((p.w - b.lo) / b.width) AS INTEGER) + 1, 1), 25) END AS g
  FROM p, b
), fixed AS (
  SELECT lo, width,
    CASE WHEN hi = lo THEN 1
         ELSE least(greatest(CASE WHEN w >= lo + g * width THEN g + 1
                                  WHEN w < lo + (g - 1) * width THEN g - 1 ELSE g END, 1), 25) END AS bin
  FROM k
)
SELECT CAST(bin AS INTEGER) AS bin, lo + (bin - 1) * width AS bin_start, lo + bin * width AS bin_end,
  count(*) AS machines
FROM fixed GROUP BY bin, lo, width
