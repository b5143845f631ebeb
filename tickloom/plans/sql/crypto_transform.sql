SELECT *, TIMESTAMPTZ '2024-07-01 06:00:00+00' AS transformed_at FROM priced_quotes
