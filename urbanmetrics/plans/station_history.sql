-- Station 1, metric 4, ordered by date and key.
SELECT f.measure_id, f.date, f.measure, s.station_name, m.metric_name
FROM fact_measure f LEFT JOIN dim_station s USING (station_id) LEFT JOIN dim_metric m USING (metric_id)
WHERE f.station_id = 1 AND f.metric_id = 4 ORDER BY f.date, f.measure_id
