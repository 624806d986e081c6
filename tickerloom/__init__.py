"""Daily market data on Spark: adjusted histories, aligned panels, forecasts and table loads."""

__version__ = "0.1.0"
