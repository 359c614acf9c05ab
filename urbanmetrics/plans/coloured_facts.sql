-- Every fact on the green-yellow-red ramp of its metric's display range.
WITH b AS (
  SELECT f.measure_id, f.metric_id, f.measure, coalesce(m.scale_min, 0.0) AS lo, coalesce(m.scale_max, 100.0) AS hi
  FROM fact_measure f LEFT JOIN dim_metric m USING (metric_id)
), t AS (
  SELECT *, least(greatest((measure::DOUBLE - lo) / (hi - lo), 0.0), 1.0) AS t FROM b
), c AS (
  SELECT *, CASE WHEN t <= 0.5 THEN 255 * (2 * t) ELSE 255 END AS r,
            CASE WHEN t <= 0.5 THEN 128 + 127 * (2 * t) ELSE 255 * (1 - (2 * t - 1)) END AS g
  FROM t
)
SELECT measure_id, metric_id, measure, lo, hi,
       CASE WHEN measure IS NULL THEN '#808080'
            ELSE lower(printf('#%02x%02x00', floor(r + 0.5)::INT, floor(g + 0.5)::INT)) END AS color
FROM c
