"""Spark jobs for record sorting, price time series, bigram statistics and social graphs."""

__version__ = "0.1.0"
