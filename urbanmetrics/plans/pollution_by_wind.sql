-- Valid hourly pollutant values beside the same hour's valid wind direction, by eighth of the compass.
WITH h AS (SELECT * FROM ({hours}) WHERE valid),
p AS (SELECT a.station_id, a.metric_id, a.value, w.value::DOUBLE AS wind
      FROM h a JOIN h w USING (station_id, date, hour)
      WHERE a.metric_id BETWEEN 1 AND 17 AND w.metric_id = 19 AND w.value BETWEEN 0 AND 360)
SELECT station_id, metric_id,
       CASE WHEN wind < 22.5 OR wind >= 337.5 THEN 'N' WHEN wind < 67.5 THEN 'NE' WHEN wind < 112.5 THEN 'E'
            WHEN wind < 157.5 THEN 'SE' WHEN wind < 202.5 THEN 'S' WHEN wind < 247.5 THEN 'SW'
            WHEN wind < 292.5 THEN 'W' ELSE 'NW' END AS sector,
       count(*) AS hours, sum(value)::DOUBLE / count(*) AS mean_value, median(value::DOUBLE) AS median_value
FROM p GROUP BY ALL
