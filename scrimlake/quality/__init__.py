"""Data quality checks for raw records and staging tables."""
