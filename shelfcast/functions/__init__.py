"""Column expressions: dates, numbers, CSV text and 14-day order profiles."""
