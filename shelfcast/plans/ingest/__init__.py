"""Jobs that load, clean and merge exports and build the daily fact tables."""
