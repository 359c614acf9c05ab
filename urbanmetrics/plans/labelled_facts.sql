-- Every fact with metric and station names.
SELECT f.measure_id, f.date, f.metric_id, m.metric_name, f.station_id, s.station_name, s.district_name, f.measure
FROM fact_measure f JOIN dim_metric m USING (metric_id) JOIN dim_station s USING (station_id)
