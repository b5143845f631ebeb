SELECT place, symbol, title, url, source, scraped_at,
       strftime(scraped_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M') AS scraped_text,
       has_bullish, has_bearish, sentiment
FROM listed_articles
WHERE place <= 20
