SELECT headline_id, symbol, title, url, source, length(title) AS title_length,
       coalesce(contains(lower(title), 'earnings'), false) AS has_earnings,
       coalesce(contains(lower(title), 'merger'), false) AS has_merger,
       coalesce(contains(lower(title), 'acquisition'), false) AS has_acquisition,
       coalesce(contains(lower(title), 'revenue'), false) AS has_revenue,
       coalesce(contains(lower(title), 'profit'), false) AS has_profit,
       coalesce(contains(lower(title), 'loss'), false) AS has_loss,
       coalesce(contains(lower(title), 'growth'), false) AS has_growth,
       coalesce(contains(lower(title), 'decline'), false) AS has_decline,
       coalesce(contains(lower(title), 'bullish'), false) AS has_bullish,
       coalesce(contains(lower(title), 'bearish'), false) AS has_bearish,
       scraped_at, TIMESTAMPTZ '2024-07-01 06:00:00+00' AS transformed_at
FROM trimmed_headlines
QUALIFY row_number() OVER (PARTITION BY symbol, title ORDER BY headline_id) = 1
