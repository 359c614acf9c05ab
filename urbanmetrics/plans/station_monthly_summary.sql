-- Monthly summary per station and metric over de-duplicated facts.
WITH d AS ({latest})
SELECT station_id, metric_id, date_trunc('month', date)::DATE AS month, count(*) AS days,
       min(measure) AS min_measure, max(measure) AS max_measure, sum(measure)::DOUBLE / count(*) AS mean_measure
FROM d GROUP BY ALL
