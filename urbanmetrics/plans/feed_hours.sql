SELECT m.metric_id::INT AS metric_id, s.station_id::BIGINT AS station_id, make_date(ANO, MES, DIA) AS date,
       unnest(range(1, 25))::INT AS hour, unnest([{hours}]) AS value, unnest([{flags}]) AS flag, landed_on
FROM {raw} r
JOIN (SELECT DISTINCT code, station_id FROM code_map WHERE feed = '{feed}' AND kind = 'station') s ON s.code = r.ESTACION::VARCHAR
JOIN (SELECT DISTINCT code, metric_id FROM code_map WHERE feed = '{feed}' AND kind = 'metric') m ON m.code = r.MAGNITUD::VARCHAR
WHERE MES BETWEEN 1 AND 12 AND DIA >= 1 AND DIA <= day(last_day(make_date(ANO, MES, 1)))
