-- Hour-wide feed rows as daily facts, computed in integer hundred-thousandths
-- so the half-away-from-zero rounding is exact.  {raw} and {feed} are filled in
-- by the caller (air_hourly/'air' or weather_hourly/'weather'); {landing} optionally adds
-- the landing day (", landed_on").
WITH r AS (
  SELECT CAST(ESTACION AS VARCHAR) AS st, CAST(MAGNITUD AS VARCHAR) AS mt,
         CAST(ROUND(H01::DECIMAL(38,5) * 100000) AS HUGEINT) + CAST(ROUND(H02::DECIMAL(38,5) * 100000) AS HUGEINT) + CAST(ROUND(H03::DECIMAL(38,5) * 100000) AS HUGEINT)
       + CAST(ROUND(H04::DECIMAL(38,5) * 100000) AS HUGEINT) + CAST(ROUND(H05::DECIMAL(38,5) * 100000) AS HUGEINT) + CAST(ROUND(H06::DECIMAL(38,5) * 100000) AS HUGEINT)
       + CAST(ROUND(H07::DECIMAL(38,5) * 100000) AS HUGEINT) + CAST(ROUND(H08::DECIMAL(38,5) * 100000) AS HUGEINT) + CAST(ROUND(H09::DECIMAL(38,5) * 100000) AS HUGEINT)
       + CAST(ROUND(H10::DECIMAL(38,5) * 100000) AS HUGEINT) + CAST(ROUND(H11::DECIMAL(38,5) * 100000) AS HUGEINT) + CAST(ROUND(H12::DECIMAL(38,5) * 100000) AS HUGEINT)
       + CAST(ROUND(H13::DECIMAL(38,5) * 100000) AS HUGEINT) + CAST(ROUND(H14::DECIMAL(38,5) * 100000) AS HUGEINT) + CAST(ROUND(H15::DECIMAL(38,5) * 100000) AS HUGEINT)
       + CAST(ROUND(H16::DECIMAL(38,5) * 100000) AS HUGEINT) + CAST(ROUND(H17::DECIMAL(38,5) * 100000) AS HUGEINT) + CAST(ROUND(H18::DECIMAL(38,5) * 100000) AS HUGEINT)
       + CAST(ROUND(H19::DECIMAL(38,5) * 100000) AS HUGEINT) + CAST(ROUND(H20::DECIMAL(38,5) * 100000) AS HUGEINT) + CAST(ROUND(H21::DECIMAL(38,5) * 100000) AS HUGEINT)
       + CAST(ROUND(H22::DECIMAL(38,5) * 100000) AS HUGEINT) + CAST(ROUND(H23::DECIMAL(38,5) * 100000) AS HUGEINT) + CAST(ROUND(H24::DECIMAL(38,5) * 100000) AS HUGEINT) AS k,
         ANO, MES, DIA {landing}
  FROM {raw}
), c AS (
  SELECT st, mt, ANO, MES, DIA {landing},
         CASE WHEN k IS NULL THEN NULL
              ELSE sign(k) * ((2 * abs(k) + 24000) // 48000) END AS cents
  FROM r
)
SELECT m.metric_id::INT AS metric_id, s.station_id::BIGINT AS station_id,
       CASE WHEN abs(c.cents) <= 9999999999 THEN (c.cents::DECIMAL(38,0) / 100)::DECIMAL(10,2) END AS measure,
       CASE WHEN MES BETWEEN 1 AND 12 AND DIA >= 1
             AND DIA <= day(last_day(make_date(ANO, MES, 1))) THEN make_date(ANO, MES, DIA) END AS date {landing}
FROM c
LEFT JOIN (SELECT DISTINCT code, station_id FROM code_map WHERE feed = '{feed}' AND kind = 'station') s ON s.code = c.st
LEFT JOIN (SELECT DISTINCT code, metric_id FROM code_map WHERE feed = '{feed}' AND kind = 'metric') m ON m.code = c.mt
