-- Triples loaded more than once and how their values differ.
SELECT metric_id, station_id, date, count(*) AS copies, count(DISTINCT measure) AS distinct_measures,
       min(measure) AS min_measure, max(measure) AS max_measure, min(measure_id) AS first_id,
       max(measure_id) AS last_id, arg_max(measure, measure_id) AS last_measure
FROM fact_measure GROUP BY ALL HAVING count(*) >= 2
