"""Demand tables and features per warehouse and item."""
