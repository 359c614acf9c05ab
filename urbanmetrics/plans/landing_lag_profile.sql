-- Rows per feed and days between data day and landing.
WITH l AS (
  SELECT 'air' AS feed, landed_on - (CASE WHEN MES BETWEEN 1 AND 12 AND DIA >= 1 AND DIA <= day(last_day(make_date(ANO, MES, 1))) THEN make_date(ANO, MES, DIA) END) AS lag FROM air_hourly
  UNION ALL
  SELECT 'weather', landed_on - (CASE WHEN MES BETWEEN 1 AND 12 AND DIA >= 1 AND DIA <= day(last_day(make_date(ANO, MES, 1))) THEN make_date(ANO, MES, DIA) END) FROM weather_hourly
  UNION ALL
  SELECT 'noise', published_on - (CASE WHEN mes BETWEEN 1 AND 12 AND dia >= 1 AND dia <= day(last_day(make_date(anio, mes, 1))) THEN make_date(anio, mes, dia) END) FROM noise_daily
  UNION ALL
  SELECT 'grid', requested_on - CAST(try_strptime(json_extract_string(payload, '$.hourly.time[0]'), '%Y-%m-%dT%H:%M') AS DATE) FROM grid_payloads
)
SELECT feed, lag::INT AS lag_days, count(*) AS rows FROM l WHERE lag IS NOT NULL GROUP BY ALL
