"""Rank stocks by probability of outperforming a benchmark, using daily prices and quarterly statements on Spark."""

__version__ = "0.1.0"
