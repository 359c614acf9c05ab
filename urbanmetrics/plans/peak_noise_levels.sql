-- Peak LAEQ and LAS01 per noise station and period, with the earliest real day of the peak.
WITH d AS (
  SELECT *, CASE WHEN mes BETWEEN 1 AND 12 AND dia >= 1 AND dia <= day(last_day(make_date(anio, mes, 1)))
                 THEN make_date(anio, mes, dia) END AS day FROM noise_daily
), g AS (
  SELECT NMT, tipo, count(*) AS rows, max(LAEQ) AS max_laeq, max(LAS01) AS max_las01 FROM d GROUP BY ALL
)
SELECT g.*, (SELECT min(day) FROM d WHERE d.NMT = g.NMT AND d.tipo = g.tipo AND d.LAEQ = g.max_laeq) AS peak_day
FROM g
