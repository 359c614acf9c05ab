-- Facts per metric at or beyond each end of its display range ([0, 100] when unset).
SELECT f.metric_id, m.metric_name, count(*) AS facts,
       count(*) FILTER (WHERE f.measure::DOUBLE <= coalesce(m.scale_min, 0.0)) AS at_or_below_min,
       count(*) FILTER (WHERE f.measure::DOUBLE >= coalesce(m.scale_max, 100.0)) AS at_or_above_max,
       (count(*) FILTER (WHERE f.measure::DOUBLE >= coalesce(m.scale_max, 100.0)))::DOUBLE / count(*) AS share_at_or_above_max,
       min(f.measure) AS min_measure, max(f.measure) AS max_measure,
       any_value(coalesce(m.scale_min, 0.0)) AS scale_min, any_value(coalesce(m.scale_max, 100.0)) AS scale_max
FROM fact_measure f LEFT JOIN dim_metric m USING (metric_id) GROUP BY ALL
