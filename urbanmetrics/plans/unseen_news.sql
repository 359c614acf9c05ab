-- Landed titles not yet in the store.
SELECT title, count(*) AS rows, min(landed_on) AS first_landed, max(landed_on) AS last_landed
FROM news_landed WHERE title NOT IN (SELECT title FROM news_store) GROUP BY title
