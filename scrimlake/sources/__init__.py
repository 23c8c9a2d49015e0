"""Data sources and sinks: input tables, plain files, the warehouse and scratch storage."""
