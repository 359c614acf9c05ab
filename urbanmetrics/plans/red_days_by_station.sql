-- Days at or above the top of the display range per station and metric.
WITH d AS ({latest}), r AS (
  SELECT d.*, d.measure::DOUBLE >= coalesce(m.scale_max, 100.0) AS red FROM d LEFT JOIN dim_metric m USING (metric_id)
)
SELECT station_id, metric_id, count(*) AS days, count(*) FILTER (WHERE red) AS red_days,
       min(date) FILTER (WHERE red) AS first_red, max(date) FILTER (WHERE red) AS last_red
FROM r GROUP BY ALL
