-- Air rows per metric code, most frequent first.
SELECT MAGNITUD, count(*) AS rows FROM air_hourly WHERE MAGNITUD IS NOT NULL GROUP BY MAGNITUD
ORDER BY rows DESC, MAGNITUD
