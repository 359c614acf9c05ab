-- Every day of every series; a missing one takes the value of the nearest station with a fact.
WITH f AS (SELECT l.metric_id, l.station_id::BIGINT AS station_id, l.date, l.measure,
                  -s.longitude::DOUBLE AS x, s.latitude::DOUBLE AS y
           FROM ({latest}) l JOIN dim_station s ON l.station_id = s.station_id),
spans AS (SELECT metric_id, station_id, x, y, min(date) AS first, max(date) AS last FROM f GROUP BY ALL),
days AS (SELECT metric_id, station_id, x, y, unnest(generate_series(first, last, INTERVAL 1 DAY))::DATE AS date FROM spans),
near AS (SELECT d.metric_id, d.station_id, d.date, f.measure, f.station_id AS source,
                sqrt(pow(f.x - d.x, 2) + pow(f.y - d.y, 2)) AS distance, f.station_id = d.station_id AS own
         FROM days d LEFT JOIN f ON d.metric_id = f.metric_id AND d.date = f.date)
SELECT metric_id, station_id, date, measure, source AS source_station_id, distance FROM near
QUALIFY row_number() OVER (PARTITION BY metric_id, station_id, date ORDER BY own DESC, distance, source) = 1
