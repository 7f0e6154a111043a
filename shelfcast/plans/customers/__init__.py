"""Feature and label tables per customer."""
