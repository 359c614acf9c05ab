-- Facts of metric 4 on its latest day, with station names.
SELECT f.measure_id, f.station_id, s.station_name, f.measure
FROM fact_measure f LEFT JOIN dim_station s USING (station_id)
WHERE f.metric_id = 4 AND f.date = (SELECT max(date) FROM fact_measure WHERE metric_id = 4)
