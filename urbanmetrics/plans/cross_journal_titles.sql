-- Titles landed by both newspapers.
SELECT title, min(landed_on) FILTER (WHERE journal = 'EL_MIRADOR') AS first_el_mirador,
       min(landed_on) FILTER (WHERE journal = 'GACETA_SUR') AS first_gaceta_sur, count(*) AS rows
FROM news_landed GROUP BY title
HAVING count(*) FILTER (WHERE journal = 'EL_MIRADOR') > 0 AND count(*) FILTER (WHERE journal = 'GACETA_SUR') > 0
