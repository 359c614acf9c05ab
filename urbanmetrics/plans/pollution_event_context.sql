-- District days with a pollutant at the top of its scale, with that day's weather and news.
WITH f AS (
  SELECT s.district_name, l.* FROM ({latest}) l JOIN dim_station s USING (station_id)
), e AS (
  SELECT district_name, date, metric_id, count(*) AS stations, max(measure) AS peak
  FROM f LEFT JOIN dim_metric m USING (metric_id)
  WHERE metric_id BETWEEN 1 AND 17 AND measure::DOUBLE >= coalesce(m.scale_max, 100) GROUP BY ALL
), w AS (
  SELECT district_name, date, avg(measure) FILTER (metric_id = 18) AS wind_speed,
         avg(measure) FILTER (metric_id = 19) AS wind_direction, avg(measure) FILTER (metric_id = 20) AS temperature,
         avg(measure) FILTER (metric_id = 21) AS humidity, avg(measure) FILTER (metric_id = 22) AS pressure,
         avg(measure) FILTER (metric_id = 23) AS radiation, avg(measure) FILTER (metric_id = 24) AS precipitation
  FROM f GROUP BY ALL
), n AS (
  SELECT date, count(*) AS headlines, avg(sentiment::DOUBLE) AS mean_sentiment FROM news_store GROUP BY date
)
SELECT e.district_name, e.date, e.metric_id, e.stations, e.peak, w.wind_speed, w.wind_direction, w.temperature,
       w.humidity, w.pressure, w.radiation, w.precipitation, coalesce(n.headlines, 0) AS headlines, n.mean_sentiment
FROM e LEFT JOIN w ON w.district_name IS NOT DISTINCT FROM e.district_name AND w.date = e.date
LEFT JOIN n ON n.date = e.date
