"""Forecasting models for order timing and demand, and tools for model explainability."""
