"""Spark jobs and analytics for a rail network's live arrival predictions."""

__version__ = "0.1.0"
