-- Every hour's value in the latest landing that has one, from the hours of both feeds.
WITH h AS (({air}) UNION ALL ({weather}))
SELECT metric_id, station_id, date, hour, max(value) AS value, bool_or(flag = 'V') AS valid, max(landed_on) AS landed_on
FROM (SELECT *, rank() OVER (PARTITION BY metric_id, station_id, date, hour ORDER BY landed_on DESC, value DESC) AS place
      FROM h WHERE value IS NOT NULL)
WHERE place = 1 GROUP BY ALL
