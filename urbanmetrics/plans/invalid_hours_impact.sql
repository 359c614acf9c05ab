-- Per sensor, hours flagged invalid and the complete rows whose daily mean they change.
-- Sums are whole numbers of 1/100000; a mean of n hours is rounded half away from zero to two places.
WITH r AS (
  SELECT 'air' AS feed, ESTACION, MAGNITUD, [{hours}] AS v, [{flags}] AS f FROM air_hourly
  UNION ALL SELECT 'weather', ESTACION, MAGNITUD, [{hours}], [{flags}] FROM weather_hourly
), s AS (
  SELECT feed, ESTACION, MAGNITUD, [(x::DECIMAL(24,5) * 100000)::HUGEINT for x in v if x IS NOT NULL] AS reported,
         [(x::DECIMAL(24,5) * 100000)::HUGEINT for x, i in v if x IS NOT NULL AND f[i] = 'V'] AS valid FROM r
), t AS (
  SELECT feed, ESTACION, MAGNITUD, len(reported) AS n, len(valid) AS k,
         coalesce(list_sum(reported), 0)::HUGEINT AS sn, coalesce(list_sum(valid), 0)::HUGEINT AS sk FROM s
)
SELECT feed, ESTACION, MAGNITUD, count(*) AS rows, sum(n)::BIGINT AS reported_hours,
       sum(n - k)::BIGINT AS invalid_hours,
       count_if(n = 24 AND (k = 0 OR sign(sn) * ((abs(sn) * 2 + 1000 * n) // (2000 * n))
                                  <> sign(sk) * ((abs(sk) * 2 + 1000 * k) // (2000 * greatest(k, 1)))))::BIGINT AS distorted_rows,
       CASE WHEN sum(n) > 0 THEN sum(sn)::DOUBLE / 100000 / sum(n) END AS mean_reported,
       CASE WHEN sum(k) > 0 THEN sum(sk)::DOUBLE / 100000 / sum(k) END AS mean_valid
FROM t GROUP BY ALL
