-- Stored sentiment per newspaper and day.
SELECT journal, date, count(*) AS articles, count(sentiment) AS scored, avg(sentiment::DOUBLE) AS mean_sentiment,
       count(*) FILTER (WHERE sentiment > 0) AS positive, count(*) FILTER (WHERE sentiment < 0) AS negative
FROM news_store GROUP BY ALL
