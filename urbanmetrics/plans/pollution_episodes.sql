-- Runs of consecutive days with a pollutant at the top of its scale.
WITH e AS (
  SELECT district_name, date, metric_id, stations, peak,
         date - row_number() OVER (PARTITION BY district_name, metric_id ORDER BY date)::INT AS run
  FROM ({events}))
SELECT district_name, metric_id, min(date) AS first_day, max(date) AS last_day, count(*)::INT AS days,
       sum(stations)::BIGINT AS station_days, max(peak) AS peak, arg_max(date, (peak, -date_diff('day', DATE '2000-01-01', date))) AS peak_day
FROM e GROUP BY district_name, metric_id, run
