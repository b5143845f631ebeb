"""Read-only analytics for prices, news, portfolios and data quality."""
