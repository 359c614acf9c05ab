-- Air facts of the week before 2024-01-15 with complete keys and measure, with names.
WITH f AS ({air_facts})
SELECT f.date, f.station_id, s.station_name, s.district_name, f.metric_id, m.metric_name, f.measure
FROM f JOIN dim_station s ON s.station_id = f.station_id JOIN dim_metric m ON m.metric_id = f.metric_id
WHERE f.date BETWEEN DATE '2024-01-08' AND DATE '2024-01-14' AND f.measure IS NOT NULL
