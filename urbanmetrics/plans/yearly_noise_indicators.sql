WITH r AS (
  SELECT NMT, make_date(anio, mes, dia) AS day, tipo, arg_max(LAEQ, (published_on, LAEQ))::DOUBLE AS level
  FROM noise_daily
  WHERE tipo IN ('D', 'E', 'N') AND LAEQ IS NOT NULL AND mes BETWEEN 1 AND 12 AND dia >= 1
    AND dia <= day(last_day(make_date(anio, mes, 1)))
  GROUP BY ALL),
y AS (
  SELECT NMT, year(day)::INT AS year, count(DISTINCT day) AS days,
         10 * log10(avg(10 ^ (level / 10)) FILTER (tipo = 'D')) AS d,
         10 * log10(avg(10 ^ (level / 10)) FILTER (tipo = 'E')) AS e,
         10 * log10(avg(10 ^ (level / 10)) FILTER (tipo = 'N')) AS n
  FROM r GROUP BY ALL)
SELECT *, 10 * log10((12 * 10 ^ (d / 10) + 4 * 10 ^ ((e + 5) / 10) + 8 * 10 ^ ((n + 10) / 10)) / 24) AS lden FROM y
