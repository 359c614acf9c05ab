-- Runs of missing data days per district between covered days.
WITH d AS (SELECT DISTINCT district, CAST(time AS DATE) AS day FROM ({grid_hours}) WHERE time IS NOT NULL),
n AS (SELECT district, day, lead(day) OVER (PARTITION BY district ORDER BY day) AS nxt FROM d)
SELECT district, day + 1 AS gap_start, nxt - 1 AS gap_end, (nxt - day - 1)::INT AS missing_days
FROM n WHERE nxt - day > 1
