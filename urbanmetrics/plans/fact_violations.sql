-- Conformed rows that break a warehouse constraint, with sorted distinct reasons.
WITH f AS ({facts}), c AS (
  SELECT f.*,
    list_sort(list_filter([
      CASE WHEN f.date IS NULL THEN 'date_null' END,
      CASE WHEN f.measure IS NULL THEN 'measure_null' END,
      CASE WHEN f.metric_id IS NULL THEN 'metric_null' END,
      CASE WHEN f.metric_id IS NOT NULL AND f.metric_id NOT IN (SELECT metric_id FROM dim_metric) THEN 'metric_unknown' END,
      CASE WHEN f.station_id IS NULL THEN 'station_null' END,
      CASE WHEN f.station_id IS NOT NULL AND f.station_id NOT IN (SELECT station_id FROM dim_station) THEN 'station_unknown' END
    ], lambda x: x IS NOT NULL)) AS reasons
  FROM f
)
SELECT metric_id, station_id, measure, date, reasons FROM c WHERE len(reasons) > 0
