"""Spark jobs that turn crawled esports pages into a warehouse, reports and models."""

__version__ = "0.1.0"
