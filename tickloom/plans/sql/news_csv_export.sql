SELECT headline_id, symbol, title, url, source, scraped_at FROM headlines
