SELECT symbol, title, first(url ORDER BY scraped_at, headline_id) AS url,
       first(source ORDER BY scraped_at, headline_id) AS source,
       min(scraped_at) AS first_seen, max(scraped_at) AS last_seen, count(*) AS times_seen
FROM sightings
GROUP BY symbol, title
