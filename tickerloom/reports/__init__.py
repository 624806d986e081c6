"""Read-only reports on the feeds, panel, features and forecasts."""
