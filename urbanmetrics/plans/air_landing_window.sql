-- Air rows landed in the seven days before 2024-03-11.
SELECT * FROM air_hourly WHERE landed_on BETWEEN DATE '2024-03-04' AND DATE '2024-03-10'
