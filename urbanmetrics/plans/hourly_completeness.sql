-- Landings and best reported-hour count per feed, station, metric code and data day.
WITH r AS (
  SELECT 'air' AS feed, * FROM air_hourly UNION ALL BY NAME SELECT 'weather' AS feed, * FROM weather_hourly
), d AS (
  SELECT feed, ESTACION, MAGNITUD, landed_on,
    CASE WHEN MES BETWEEN 1 AND 12 AND DIA >= 1 AND DIA <= day(last_day(make_date(ANO, MES, 1)))
         THEN make_date(ANO, MES, DIA) END AS data_day,
    (H01 IS NOT NULL)::INT + (H02 IS NOT NULL)::INT + (H03 IS NOT NULL)::INT + (H04 IS NOT NULL)::INT
    + (H05 IS NOT NULL)::INT + (H06 IS NOT NULL)::INT + (H07 IS NOT NULL)::INT + (H08 IS NOT NULL)::INT
    + (H09 IS NOT NULL)::INT + (H10 IS NOT NULL)::INT + (H11 IS NOT NULL)::INT + (H12 IS NOT NULL)::INT
    + (H13 IS NOT NULL)::INT + (H14 IS NOT NULL)::INT + (H15 IS NOT NULL)::INT + (H16 IS NOT NULL)::INT
    + (H17 IS NOT NULL)::INT + (H18 IS NOT NULL)::INT + (H19 IS NOT NULL)::INT + (H20 IS NOT NULL)::INT
    + (H21 IS NOT NULL)::INT + (H22 IS NOT NULL)::INT + (H23 IS NOT NULL)::INT + (H24 IS NOT NULL)::INT AS hours
  FROM r
)
SELECT feed, ESTACION, MAGNITUD, data_day, count(*) AS rows, count(DISTINCT landed_on) AS landings,
       max(hours)::INT AS best_hours, (max(hours) = 24)::INT AS full_days
FROM d GROUP BY ALL
