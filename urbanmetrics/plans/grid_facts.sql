-- Daily district means of the six gridded variables (0 when all NULL), six facts per group;
-- {group_extra} adds grouping columns and {landing_ref} carries the landing day when asked.
-- Means are exact: sums in hundred-thousandths, rounded half away from zero in integers.
WITH h AS ({grid_hours}), g AS (
  SELECT district, CAST(time AS DATE) AS date, {group_extra}
    sum(CAST(round(snowfall * 100000) AS HUGEINT)) AS s1, count(snowfall) AS n1,
    sum(CAST(round(snow_depth * 100000) AS HUGEINT)) AS s2, count(snow_depth) AS n2,
    sum(CAST(round(cloud_cover * 100000) AS HUGEINT)) AS s3, count(cloud_cover) AS n3,
    sum(CAST(round(soil_temperature_0_to_7cm * 100000) AS HUGEINT)) AS s4, count(soil_temperature_0_to_7cm) AS n4,
    sum(CAST(round(soil_moisture_0_to_7cm * 100000) AS HUGEINT)) AS s5, count(soil_moisture_0_to_7cm) AS n5,
    sum(CAST(round(terrestrial_radiation * 100000) AS HUGEINT)) AS s6, count(terrestrial_radiation) AS n6
  FROM h GROUP BY ALL
), u AS (
  SELECT district, date, 'snowfall' AS v, s1 AS s, n1 AS n {landing_ref} FROM g UNION ALL
  SELECT district, date, 'snow_depth', s2, n2 {landing_ref} FROM g UNION ALL
  SELECT district, date, 'cloud_cover', s3, n3 {landing_ref} FROM g UNION ALL
  SELECT district, date, 'soil_temperature_0_to_7cm', s4, n4 {landing_ref} FROM g UNION ALL
  SELECT district, date, 'soil_moisture_0_to_7cm', s5, n5 {landing_ref} FROM g UNION ALL
  SELECT district, date, 'terrestrial_radiation', s6, n6 {landing_ref} FROM g
)
SELECT m.metric_id::INT AS metric_id, st.station_id::BIGINT AS station_id,
       CASE WHEN n = 0 THEN 0::DECIMAL(10,2)
            ELSE ((sign(s) * ((2 * abs(s) + n * 1000) // (2 * n * 1000)))::DECIMAL(38,0) / 100)::DECIMAL(10,2) END AS measure,
       u.date {landing_ref}
FROM u
LEFT JOIN (SELECT DISTINCT code, station_id FROM code_map WHERE feed = 'grid' AND kind = 'station') st ON st.code = u.district
LEFT JOIN (SELECT DISTINCT code, metric_id FROM code_map WHERE feed = 'grid' AND kind = 'metric') m ON m.code = u.v
