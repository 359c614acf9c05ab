-- Distinct noise rows known on {run_date} whose data day is in [{mark}, {run_date}].
WITH k AS (
  SELECT DISTINCT NMT, anio, mes, dia, tipo, LAEQ, LAS01, LAS10, LAS50, LAS90, LAS99
  FROM noise_daily WHERE published_on <= DATE '{run_date}'
), d AS (
  SELECT *, CASE WHEN mes BETWEEN 1 AND 12 AND dia >= 1 AND dia <= day(last_day(make_date(anio, mes, 1)))
                 THEN make_date(anio, mes, dia) END AS data_day FROM k
)
SELECT * FROM d WHERE data_day BETWEEN DATE '{mark}' AND DATE '{run_date}'
