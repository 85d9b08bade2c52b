"""Tabular profiling, feature engineering and gradient-boosted regression on Spark."""

__version__ = "0.2.0"
