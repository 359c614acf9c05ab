-- Distinct stations and facts per metric and day.
SELECT metric_id, date, count(DISTINCT station_id) AS stations, count(*) AS facts FROM fact_measure GROUP BY ALL
