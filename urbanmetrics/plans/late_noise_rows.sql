-- Noise rows first published on or after the Monday batch that covers their data day.
WITH f AS (
  SELECT NMT, anio, mes, dia, tipo, LAEQ, LAS01, LAS10, LAS50, LAS90, LAS99, min(published_on) AS published_on
  FROM noise_daily GROUP BY ALL
), d AS (
  SELECT *, CASE WHEN mes BETWEEN 1 AND 12 AND dia >= 1 AND dia <= day(last_day(make_date(anio, mes, 1)))
                 THEN make_date(anio, mes, dia) END AS data_day FROM f
), m AS (
  SELECT *, data_day + (7 - (isodow(data_day) - 1) % 7)::INT AS missed_batch FROM d WHERE data_day IS NOT NULL
)
SELECT NMT, data_day, tipo, published_on, missed_batch, (published_on - missed_batch + 1)::INT AS days_late
FROM m WHERE published_on >= missed_batch
