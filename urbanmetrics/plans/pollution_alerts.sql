-- Per metric, station and day the earliest landing at or above the top of the scale, with its largest measure.
SELECT f.metric_id, f.station_id, f.date, arg_min(f.measure, (f.landed_on, -f.measure)) AS measure,
       min(f.landed_on) AS alerted_on
FROM ({valid}) f JOIN dim_metric m USING (metric_id)
WHERE f.measure::DOUBLE >= coalesce(m.scale_max, 100)
GROUP BY f.metric_id, f.station_id, f.date
