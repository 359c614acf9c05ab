-- Whole-day noise rows of {noise} as six facts each (one per level), NULL levels kept;
-- {landing} optionally adds the landing day (", published_on AS landed_on").
WITH r AS (
  SELECT CAST(NMT AS VARCHAR) AS st,
         CASE WHEN mes BETWEEN 1 AND 12 AND dia >= 1 AND dia <= day(last_day(make_date(anio, mes, 1)))
              THEN make_date(anio, mes, dia) END AS date,
         LAEQ, LAS01, LAS10, LAS50, LAS90, LAS99 {landing}
  FROM {noise} WHERE tipo = 'T'
), u AS (
  SELECT st, date, 'LAEQ' AS mcode, LAEQ AS level {landing_ref} FROM r UNION ALL
  SELECT st, date, 'LAS01', LAS01 {landing_ref} FROM r UNION ALL
  SELECT st, date, 'LAS10', LAS10 {landing_ref} FROM r UNION ALL
  SELECT st, date, 'LAS50', LAS50 {landing_ref} FROM r UNION ALL
  SELECT st, date, 'LAS90', LAS90 {landing_ref} FROM r UNION ALL
  SELECT st, date, 'LAS99', LAS99 {landing_ref} FROM r
)
SELECT m.metric_id::INT AS metric_id, s.station_id::BIGINT AS station_id,
       (sign(level) * floor(abs(level) * 100 + 0.5) / 100)::DECIMAL(10,2) AS measure, u.date {landing_ref}
FROM u
LEFT JOIN (SELECT DISTINCT code, station_id FROM code_map WHERE feed = 'noise' AND kind = 'station') s ON s.code = u.st
LEFT JOIN (SELECT DISTINCT code, metric_id FROM code_map WHERE feed = 'noise' AND kind = 'metric') m ON m.code = u.mcode
