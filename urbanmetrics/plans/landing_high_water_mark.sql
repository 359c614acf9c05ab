-- Latest landed day per feed, default 2023-01-01.
SELECT 'air' AS feed, coalesce(max(landed_on), DATE '2023-01-01') AS high_water_mark FROM air_hourly UNION ALL
SELECT 'weather', coalesce(max(landed_on), DATE '2023-01-01') FROM weather_hourly UNION ALL
SELECT 'noise', coalesce(max(CASE WHEN mes BETWEEN 1 AND 12 AND dia >= 1 AND dia <= day(last_day(make_date(anio, mes, 1))) THEN make_date(anio, mes, dia) END), DATE '2023-01-01') FROM noise_daily UNION ALL
SELECT 'grid', coalesce(max(requested_on), DATE '2023-01-01') FROM grid_payloads
