"""Demand forecasting models and the stock plans derived from them."""
