-- Stored headlines of GACETA_SUR with title, date and sentiment only.
SELECT title, date, sentiment FROM news_store WHERE journal = 'GACETA_SUR'
