-- First and last fact day per series and days behind the table's latest day.
SELECT metric_id, station_id, min(date) AS first_day, max(date) AS last_day, count(*) AS facts,
       ((SELECT max(date) FROM fact_measure) - max(date))::INT AS days_behind
FROM fact_measure GROUP BY ALL
