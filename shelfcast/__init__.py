"""Order prediction, demand forecasting and stock planning on Apache Spark."""

__version__ = "0.1.0"
