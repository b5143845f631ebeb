"""Models trained with Spark MLlib: headline sentiment, volatility forecasts and risk classes."""
