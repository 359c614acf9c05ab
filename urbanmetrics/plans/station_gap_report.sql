-- Runs of missing days inside each (metric, station) fact series.
WITH d AS (SELECT DISTINCT metric_id, station_id, date FROM fact_measure),
n AS (SELECT *, lead(date) OVER (PARTITION BY metric_id, station_id ORDER BY date) AS nxt FROM d)
SELECT metric_id, station_id, date + 1 AS gap_start, nxt - 1 AS gap_end, (nxt - date - 1)::INT AS missing_days
FROM n WHERE nxt - date > 1
