"""Column expressions for dates, numbers and CSV text."""
