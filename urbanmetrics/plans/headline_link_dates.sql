-- Link dates of landed headlines and whether they equal the landing day.
WITH p AS (
  SELECT *, string_split(link, '/') AS seg FROM news_landed
), d AS (
  SELECT *,
    CASE WHEN journal = 'EL_MIRADOR' AND len(seg) >= 2
              AND regexp_full_match(seg[len(seg) - 1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(seg[len(seg) - 1], '%Y-%m-%d')::DATE
         WHEN journal = 'GACETA_SUR' AND len(string_split(seg[len(seg)], '-')) >= 2
              AND regexp_full_match(left(string_split(seg[len(seg)], '-')[len(string_split(seg[len(seg)], '-')) - 1], 8), '[0-9]{8}')
         THEN try_strptime(left(string_split(seg[len(seg)], '-')[len(string_split(seg[len(seg)], '-')) - 1], 8), '%Y%m%d')::DATE
    END AS link_date
  FROM p
)
SELECT title, link, journal, landed_on, link_date, coalesce(link_date = landed_on, false) AS same_day FROM d
