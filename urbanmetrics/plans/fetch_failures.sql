-- Fetches per newspaper and day with failures and their distinct statuses.
SELECT journal, CAST(fetched_at AS DATE) AS day, count(*) AS fetches, count(*) FILTER (WHERE status <> 200) AS failures,
       coalesce(list_sort(list_distinct(list(status) FILTER (WHERE status <> 200))), []) AS statuses
FROM news_pages GROUP BY ALL
