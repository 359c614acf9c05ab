-- One document per landed title; later non-NULL fields win.
SELECT title,
  arg_max(link, (landed_on, journal, link, description IS NOT NULL, description)) AS link,
  arg_max(description, (landed_on, journal, link, description IS NOT NULL, description)) FILTER (WHERE description IS NOT NULL) AS description,
  arg_max(journal, (landed_on, journal, link, description IS NOT NULL, description)) AS journal,
  arg_max(landed_on, (landed_on, journal, link, description IS NOT NULL, description)) AS date,
  count(*) AS copies
FROM news_landed GROUP BY title
