-- Headlines whose title holds every name of a district as whole words, without regard to case and accents.
WITH d AS (SELECT DISTINCT district_name FROM dim_station),
parts AS (SELECT district_name, unnest(CASE WHEN regexp_matches(district_name, '\([^()]*\)\s*$')
                 THEN [regexp_extract(district_name, '^(.*)\(([^()]*)\)\s*$', 1),
                       regexp_extract(district_name, '^(.*)\(([^()]*)\)\s*$', 2)]
                 ELSE [district_name] END) AS name FROM d),
names AS (SELECT district_name, trim(regexp_replace(strip_accents(lower(name)), '\s+', ' ', 'g')) AS name FROM parts),
titles AS (SELECT *, regexp_replace(strip_accents(lower(title)), '\s+', ' ', 'g') AS plain FROM news_store)
SELECT n.district_name, t.title, t.date, t.journal, t.sentiment
FROM titles t, names n
GROUP BY ALL
HAVING bool_and(regexp_matches(n.name, '[\p{L}\p{Nd}]') AND regexp_matches(
    t.plain, '(^|[^\p{L}\p{Nd}])' || regexp_escape(n.name) || '($|[^\p{L}\p{Nd}])'))
