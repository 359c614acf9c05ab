-- Feed codes absent from the code map, with row counts and first/last landing day.
WITH seen AS (
  SELECT 'air' AS feed, 'station' AS kind, CAST(ESTACION AS VARCHAR) AS code, landed_on AS d FROM air_hourly UNION ALL
  SELECT 'air', 'metric', CAST(MAGNITUD AS VARCHAR), landed_on FROM air_hourly UNION ALL
  SELECT 'weather', 'station', CAST(ESTACION AS VARCHAR), landed_on FROM weather_hourly UNION ALL
  SELECT 'weather', 'metric', CAST(MAGNITUD AS VARCHAR), landed_on FROM weather_hourly UNION ALL
  SELECT 'noise', 'station', CAST(NMT AS VARCHAR), published_on FROM noise_daily UNION ALL
  SELECT 'grid', 'station', district, requested_on FROM grid_payloads
)
SELECT feed, kind, code, count(*) AS rows, min(d) AS first_seen, max(d) AS last_seen
FROM seen s
WHERE NOT EXISTS (SELECT 1 FROM code_map m WHERE m.feed = s.feed AND m.kind = s.kind AND m.code = s.code)
GROUP BY ALL
