-- Daily range and mean of every metric over a district's stations.
SELECT s.district_name, f.metric_id, f.date, count(*) AS stations, min(f.measure) AS min_measure,
       max(f.measure) AS max_measure, sum(f.measure)::DOUBLE / count(*) AS mean_measure
FROM ({latest}) f JOIN dim_station s USING (station_id) GROUP BY ALL
