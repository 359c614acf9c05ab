-- Days of 2023 and 2024 for which a feed landed nothing.
WITH landed AS (
  SELECT 'air' AS feed, landed_on AS day FROM air_hourly
  UNION SELECT 'weather', landed_on FROM weather_hourly
  UNION SELECT 'noise', make_date(anio, mes, dia) FROM noise_daily
        WHERE published_on <= DATE '2024-12-31' AND mes BETWEEN 1 AND 12 AND dia >= 1
          AND dia <= day(last_day(make_date(anio, CASE WHEN mes BETWEEN 1 AND 12 THEN mes ELSE 1 END, 1)))
  UNION SELECT 'grid', requested_on FROM ({grid_hours})
)
SELECT feed, day::DATE AS missing_day
FROM unnest(['air', 'weather', 'noise', 'grid']) t(feed), generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY) s(day)
WHERE NOT EXISTS (SELECT 1 FROM landed l WHERE l.feed = t.feed AND l.day = s.day::DATE)
