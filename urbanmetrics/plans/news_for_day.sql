-- The latest day's stored headlines with gauge and labels.
SELECT title, link, description, replace(journal, '_', ' ') AS journal_label, strftime(date, '%Y/%m/%d') AS date_label,
       sentiment, (sentiment::DOUBLE + 1) * 50 AS gauge
FROM news_store WHERE date = (SELECT max(date) FROM news_store)
