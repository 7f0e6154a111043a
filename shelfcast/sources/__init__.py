"""Readers for input tables, and writers for results, reports and stored tables."""
