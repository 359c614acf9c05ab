-- Five most recent facts per (metric, station) series.
SELECT metric_id, station_id, rank::INT AS rank, measure_id, date, measure FROM (
  SELECT *, row_number() OVER (PARTITION BY metric_id, station_id ORDER BY date DESC, measure_id DESC) AS rank
  FROM fact_measure
) WHERE rank <= 5
