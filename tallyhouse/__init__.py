"""Tallyhouse: Spark jobs that turn messy operational tables into clean models and metrics."""

__version__ = "0.1.0"
