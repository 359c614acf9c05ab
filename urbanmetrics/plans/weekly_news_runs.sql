WITH runs AS (
  SELECT title, (date_trunc('week', landed_on) + INTERVAL 7 DAY)::DATE AS as_of, count(*) AS documents
  FROM news_landed GROUP BY ALL),
marked AS (
  SELECT *, as_of = min(as_of) OVER (PARTITION BY title) AND title NOT IN (SELECT title FROM news_store) AS fresh
  FROM runs)
SELECT as_of, sum(documents)::BIGINT AS documents, count_if(fresh)::BIGINT AS inserted,
       count_if(NOT fresh)::BIGINT AS updated,
       ((SELECT count(*) FROM news_store) + sum(count_if(fresh)) OVER (ORDER BY as_of))::BIGINT AS store_titles
FROM marked GROUP BY as_of
