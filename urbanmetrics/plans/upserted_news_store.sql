-- The store after applying the headlines landed in [{start}, {end}] by exact title.
WITH inc AS (
  SELECT title,
    arg_max(link, (landed_on, journal, link, description IS NOT NULL, description)) AS link,
    arg_max(description, (landed_on, journal, link, description IS NOT NULL, description)) FILTER (WHERE description IS NOT NULL) AS description,
    arg_max(journal, (landed_on, journal, link, description IS NOT NULL, description)) AS journal,
    max(landed_on) AS date
  FROM news_landed WHERE landed_on BETWEEN DATE '{start}' AND DATE '{end}' GROUP BY title
)
SELECT coalesce(i.title, s.title) AS title, coalesce(i.link, s.link) AS link,
       coalesce(i.description, s.description) AS description, coalesce(i.journal, s.journal) AS journal,
       coalesce(i.date, s.date) AS date, s.sentiment
FROM news_store s FULL OUTER JOIN inc i ON i.title = s.title
