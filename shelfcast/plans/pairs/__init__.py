"""Customer-item feature and label tables and their data quality checks."""
