-- Warehouse against the rebuild, per (metric, station, date).
WITH r AS ({rebuilt}), s AS ({latest})
SELECT coalesce(r.metric_id, s.metric_id) AS metric_id, coalesce(r.station_id, s.station_id) AS station_id,
       coalesce(r.date, s.date) AS date, r.measure AS raw_measure, s.measure AS stored_measure,
       CASE WHEN r.measure IS NULL THEN 'stored_only' WHEN s.measure IS NULL THEN 'raw_only'
            WHEN r.measure = s.measure THEN 'match' ELSE 'differs' END AS status
FROM r FULL OUTER JOIN s ON r.metric_id = s.metric_id AND r.station_id = s.station_id AND r.date = s.date
