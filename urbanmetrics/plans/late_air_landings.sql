-- Air and weather rows first landed on or after the Monday batch that covers their data day.
WITH f AS (
  SELECT 'air' AS feed, * EXCLUDE (landed_on), min(landed_on) AS landed_on FROM air_hourly GROUP BY ALL
  UNION ALL SELECT 'weather', * EXCLUDE (landed_on), min(landed_on) FROM weather_hourly GROUP BY ALL
), d AS (
  SELECT *, CASE WHEN MES BETWEEN 1 AND 12 AND DIA >= 1 AND DIA <= day(last_day(make_date(ANO, MES, 1)))
                 THEN make_date(ANO, MES, DIA) END AS data_day FROM f
), m AS (
  SELECT *, data_day + (8 - isodow(data_day))::INT AS missed_batch FROM d WHERE data_day IS NOT NULL
)
SELECT feed, ESTACION, MAGNITUD, PUNTO_MUESTREO, data_day, landed_on, missed_batch,
       (landed_on - missed_batch + 1)::INT AS days_late
FROM m WHERE landed_on >= missed_batch
